SELECT src_file, src_row, outlet_id,
    label(zone_name, 'Unmapped') AS zone_name,
    text(region_name) AS region_name,
    text(territory) AS territory,
    label(outlet_type, 'Untagged') AS outlet_type,
    text(channel) AS channel
FROM outlets
QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY src_file, src_row) = 1
