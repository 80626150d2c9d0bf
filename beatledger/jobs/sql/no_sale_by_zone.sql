-- uses: visits
SELECT *, rounded(100 * n, tc, 1) AS pct
FROM (SELECT zone_name, count(*) FILTER (net <= 0) AS n, count(*) AS tc FROM visits GROUP BY 1)
WHERE n > 0
