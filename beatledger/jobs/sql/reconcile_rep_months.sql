-- uses: visits, reporting_productivity
SELECT *,
    CASE WHEN tc IS NULL THEN 'no_visits'
        WHEN reported_tc IS NULL THEN 'not_reported'
        WHEN round(100 * abs(pc / tc - coalesce(reported_pc / nullif(reported_tc, 0), 0)), 11) <= 1
            THEN 'ok'
        ELSE 'differs' END AS verdict
FROM (
    SELECT rep, period_name, count(*) AS tc, count(*) FILTER (productive) AS pc
    FROM visits GROUP BY 1, 2
)
FULL JOIN (
    SELECT rep, period_name, sum(tc)::DOUBLE AS reported_tc, sum(pc)::DOUBLE AS reported_pc
    FROM reporting_productivity GROUP BY 1, 2
) USING (rep, period_name)
