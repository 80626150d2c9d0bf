-- uses: shops
SELECT * EXCLUDE (lapsed_net),
    rounded(100 * (at_risk + churned), outlets, 1) AS lapsed_pct, lapsed_net
FROM (
    SELECT rep, count(*) AS outlets,
        count(*) FILTER (seg IN ('Active', 'New')) AS active,
        count(*) FILTER (seg = 'At risk') AS at_risk,
        count(*) FILTER (seg = 'Churned') AS churned,
        coalesce(sum(net) FILTER (seg IN ('At risk', 'Churned')), 0)::DOUBLE AS lapsed_net
    FROM shops GROUP BY 1
)
