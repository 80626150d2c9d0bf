-- uses: load_order_lines
SELECT order_ts::DATE AS order_day, zone_name, label(category, 'Uncategorised') AS category,
    count(*) AS line_count, sum(qty)::DOUBLE AS qty, sum(net)::DOUBLE AS net
FROM load_order_lines
WHERE product != '' AND order_ts IS NOT NULL
GROUP BY 1, 2, 3
