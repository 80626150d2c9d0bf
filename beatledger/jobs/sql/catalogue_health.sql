-- uses: product_sales
SELECT (SELECT count(DISTINCT category) FROM product_lines) AS cat_count,
    count(*) FILTER (net > 0) AS sku_selling,
    count(*) FILTER (net <= 0) AS sku_dead
FROM product_sales
