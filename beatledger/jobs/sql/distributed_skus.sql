-- uses: pivot_rows
SELECT product,
    row_number() OVER (ORDER BY sum(total) DESC, product) AS place,
    sum(total) AS calls,
    count(DISTINCT rep) AS reps,
    [sum(by_month[1]), sum(by_month[2]), sum(by_month[3]), sum(by_month[4]), sum(by_month[5])]
        AS monthly
FROM pivot_rows
GROUP BY 1
HAVING sum(total) > 0
