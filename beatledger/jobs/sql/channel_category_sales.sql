-- uses: product_lines, load_outlets
SELECT coalesce(channel, 'Unmapped') AS channel, category,
    sum(net)::DOUBLE AS net, sum(qty)::DOUBLE AS qty,
    count(*) AS line_count, count(DISTINCT outlet_id) AS outlets
FROM product_lines LEFT JOIN load_outlets USING (outlet_id)
GROUP BY 1, 2
