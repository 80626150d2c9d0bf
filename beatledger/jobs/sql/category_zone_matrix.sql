-- uses: ranked_categories, selling_zones
SELECT category, zone_name, cat_rank, cat_net::DOUBLE AS cat_net, cat_outlets,
    coalesce(sales, 0)::DOUBLE AS net,
    rounded(100 * sales, zone_net, 1) AS share_pct,
    coalesce(buyers, 0) AS outlets
FROM (
    SELECT *, unnest((SELECT list(zone_name) FROM selling_zones)) AS zone_name
    FROM ranked_categories
)
JOIN selling_zones USING (zone_name)
LEFT JOIN (
    SELECT category, zone_name, sum(net) AS sales, count(DISTINCT outlet_id) AS buyers
    FROM product_lines GROUP BY 1, 2
) USING (category, zone_name)
