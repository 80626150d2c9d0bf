-- uses: reporting_lines
SELECT visit_id,
    first(outlet_id ORDER BY src_file, src_row) FILTER (outlet_id IS NOT NULL) AS outlet_id,
    first(period_name ORDER BY src_file, src_row) AS period_name,
    first(order_ts ORDER BY src_file, src_row) FILTER (order_ts IS NOT NULL) AS order_ts,
    first(rep ORDER BY src_file, src_row) AS rep,
    first(rep_level ORDER BY src_file, src_row) AS rep_level,
    first(zone_name ORDER BY src_file, src_row) AS zone_name,
    first(region_name ORDER BY src_file, src_row) AS region_name,
    first(outlet_type ORDER BY src_file, src_row) AS outlet_type,
    first(reason_cat ORDER BY src_file, src_row) AS reason_cat,
    first(reason ORDER BY src_file, src_row) AS reason,
    sum(net) AS net,
    count(*) FILTER (product != '') AS line_count,
    sum(net) > 0 AS productive
FROM reporting_lines
WHERE visit_id IS NOT NULL
GROUP BY visit_id
