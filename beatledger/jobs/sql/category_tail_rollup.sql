-- uses: category_zone_matrix
WITH tail AS (SELECT category FROM ranked_categories WHERE cat_rank > 18)
SELECT cat_rank, zone_name, category, cat_net, cat_outlets, net, share_pct, outlets
FROM category_zone_matrix
WHERE cat_rank <= 18
UNION ALL
SELECT 19, zone_name,
    'All other categories (' || (SELECT count(*) FROM tail) || ')',
    (SELECT sum(net) FROM product_lines SEMI JOIN tail USING (category)),
    (SELECT count(DISTINCT outlet_id) FROM product_lines SEMI JOIN tail USING (category)),
    sum(net::DECIMAL(24,4)), sum(share_pct::DECIMAL(24,1)), 0
FROM category_zone_matrix
WHERE cat_rank > 18
GROUP BY zone_name
