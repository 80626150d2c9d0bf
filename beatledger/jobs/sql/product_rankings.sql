-- uses: product_sales
SELECT 'top' AS list_name, row_number() OVER (ORDER BY net DESC, product) AS rank_no, *
FROM product_sales QUALIFY rank_no <= 20
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY net, product) AS rank_no, *
FROM product_sales WHERE net > 0 QUALIFY rank_no <= 20
UNION ALL
SELECT 'catalogue', row_number() OVER (ORDER BY net DESC, product) AS rank_no, *
FROM product_sales WHERE net > 0 QUALIFY rank_no <= 250
