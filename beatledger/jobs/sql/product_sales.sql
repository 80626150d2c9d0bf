-- uses: product_lines
SELECT product, first(category ORDER BY src_file, src_row) AS category,
    sum(net)::DOUBLE AS net, sum(qty)::DOUBLE AS qty,
    count(DISTINCT outlet_id) AS outlets, count(*) AS line_count
FROM product_lines
GROUP BY 1
