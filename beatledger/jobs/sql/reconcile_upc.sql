-- uses: load_visit_lines, load_upc, reporting_months
SELECT rep, product, period_name,
    coalesce(counted, 0) AS counted_upc,
    coalesce(stated, 0)::DOUBLE AS pivot_upc,
    (coalesce(stated, 0) - coalesce(counted, 0))::DOUBLE AS diff
FROM (
    SELECT rep, product, monthname(visit_date) AS period_name, count(DISTINCT shop) AS counted
    FROM load_visit_lines
    WHERE net > 0 AND monthname(visit_date) IN (SELECT period_name FROM reporting_months)
    GROUP BY 1, 2, 3
)
FULL JOIN (
    SELECT rep, product, period_name, sum(upc) AS stated FROM load_upc GROUP BY 1, 2, 3
) USING (rep, product, period_name)
WHERE diff != 0
