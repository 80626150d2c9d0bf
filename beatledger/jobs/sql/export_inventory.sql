WITH files AS (
    SELECT file_path, dropped_at, octet_length(file_bytes) AS size, sha256(file_bytes) AS sha256,
        regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
        split_part(file_path, '/', -1) AS file_name,
        CASE
            WHEN file_name GLOB 'Secondary_Order_Dump*.xlsx' THEN 'orders'
            WHEN file_name GLOB 'Outlet_Dump_GeoHierarchy*.xlsx' THEN 'outlets'
            WHEN file_name GLOB '*_Users*.csv' THEN 'roster'
            WHEN file_name GLOB '*_Beats*.csv' THEN 'beats'
            WHEN file_name GLOB 'Employee_Productivity_Report*.xlsx' THEN 'productivity'
            WHEN file_name GLOB 'Beat_Visit_Coverage*.xlsx' THEN 'coverage'
            WHEN file_name GLOB '*ProductPerformance*.xlsx' THEN 'performance'
        END AS kind
    FROM export_files
), selected AS (
    SELECT *, kind IS NOT NULL AND (kind IN ('orders', 'productivity', 'performance')
        OR file_path = min(file_path) OVER (PARTITION BY folder, kind)) AS chosen
    FROM files
), compared AS (
    SELECT *, CASE WHEN chosen AND size > 0 THEN nullif(first_value(file_path) OVER
        (PARTITION BY sha256, chosen ORDER BY dropped_at, file_path), file_path) END AS copy_of
    FROM selected
)
SELECT file_path, folder, kind, dropped_at, size, sha256,
    CASE WHEN kind IS NULL THEN 'stray' WHEN NOT chosen THEN 'passed_over'
        WHEN size = 0 THEN 'empty' WHEN copy_of IS NOT NULL THEN 'copy' ELSE 'original'
    END AS status,
    copy_of
FROM compared
