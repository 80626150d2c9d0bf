-- uses: shops, share_of_national
SELECT strftime(max(last_date), '%d %b %Y') AS as_of, 30 AS band_active, 60 AS band_risk,
    count(*) AS outlets, count(DISTINCT rep) AS reps,
    coalesce(sum(net) FILTER (seg = 'Churned'), 0)::DOUBLE AS churn_net,
    coalesce(sum(net) FILTER (seg = 'At risk'), 0)::DOUBLE AS risk_net,
    rounded(100 * count(*) FILTER (visits > 1), count(*), 1) AS repeat_pct,
    (FROM share_of_national) AS scope_net_pct
FROM shops
HAVING count(*) > 0
