-- uses: product_lines, load_outlets
SELECT zone_name,
    row_number() OVER (ORDER BY base DESC, zone_name) AS zone_rank,
    coalesce(sales, 0) AS zone_net,
    coalesce(buyers, 0) AS zone_outlets
FROM (SELECT zone_name, count(*) AS base FROM load_outlets GROUP BY 1)
LEFT JOIN (
    SELECT zone_name, sum(net) AS sales, count(DISTINCT outlet_id) AS buyers
    FROM product_lines GROUP BY 1
) USING (zone_name)
WHERE zone_name != 'Unmapped'
    AND zone_name IN (SELECT zone_name FROM reporting_lines GROUP BY 1 HAVING sum(net) > 0)
