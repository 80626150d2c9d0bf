-- uses: pivot_rows
SELECT rep,
    first(manager ORDER BY times DESC, manager) AS manager,
    count(DISTINCT product) FILTER (total > 0) AS skus
FROM (SELECT *, count(*) OVER (PARTITION BY rep, manager) AS times FROM pivot_rows)
GROUP BY 1
