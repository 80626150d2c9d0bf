SELECT *, list_sum(by_month) AS total
FROM (
    SELECT src_file, src_row,
        label(last_value(manager IGNORE NULLS) OVER above, 'Unassigned') AS manager,
        text(last_value(rep_code IGNORE NULLS) OVER above) AS rep_code,
        text(last_value(rep IGNORE NULLS) OVER above) AS rep,
        text(last_value(product IGNORE NULLS) OVER above) AS product,
        [number(april_upc), number(may_upc), number(june_upc), number(july_upc), number(august_upc)]
            AS by_month
    FROM upc_pivot
    WINDOW above AS (PARTITION BY src_file ORDER BY src_row)
)
