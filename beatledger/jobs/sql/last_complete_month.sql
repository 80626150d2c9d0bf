-- uses: pivot_rows
SELECT CASE WHEN sum(by_month[5]) < 0.7 * sum(by_month[4]) THEN 4 ELSE 5 END AS month_no
FROM pivot_rows
