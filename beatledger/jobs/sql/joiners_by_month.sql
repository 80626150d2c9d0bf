-- uses: load_roster
SELECT strftime(joined_ts, '%Y-%m') AS join_month, count(*) AS n
FROM load_roster
WHERE joined_ts IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 14
