-- uses: shops
SELECT seg, n, sales::DOUBLE AS net,
    rounded(100 * n, sum(n) OVER (), 1) AS pct,
    rounded(100 * sales, sum(sales) OVER (), 1) AS share_net,
    rounded(sales, n, 0) AS avg_net
FROM (
    SELECT seg, count(shop) AS n, coalesce(sum(net), 0) AS sales
    FROM (VALUES ('Active'), ('New'), ('At risk'), ('Churned')) AS segments (seg)
    LEFT JOIN shops USING (seg)
    GROUP BY 1
)
WHERE EXISTS (FROM shops)
