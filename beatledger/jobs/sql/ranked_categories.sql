-- uses: product_lines
SELECT category,
    row_number() OVER (ORDER BY sum(net) DESC, category) AS cat_rank,
    sum(net) AS cat_net,
    count(DISTINCT outlet_id) AS cat_outlets
FROM product_lines
GROUP BY 1
