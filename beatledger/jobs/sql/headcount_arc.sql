-- uses: reporting_productivity
SELECT period_name,
    count(*) AS roster_rows,
    count(*) FILTER (user_status = 'Active') AS active_rows,
    trunc(sum(tc))::BIGINT AS tc,
    trunc(sum(pc))::BIGINT AS pc,
    rounded(100 * sum(pc), sum(tc), 1) AS conv
FROM reporting_productivity
GROUP BY 1
