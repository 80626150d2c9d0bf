-- uses: load_upc, reporting_months, last_complete_month
SELECT period_name, calls::DOUBLE AS upc, skus, reps,
    rounded(pairs, reps, 1) AS skus_per_rep,
    rounded(calls, reps, 0) AS upc_per_rep,
    month_no > (FROM last_complete_month) AS is_partial,
    month_no = (FROM last_complete_month) AS is_last_complete
FROM (
    SELECT period_name, month_no, coalesce(sum(upc), 0) AS calls,
        count(DISTINCT product) FILTER (upc > 0) AS skus,
        count(DISTINCT rep) FILTER (upc > 0) AS reps,
        count(DISTINCT [rep, product]) FILTER (upc > 0) AS pairs
    FROM reporting_months LEFT JOIN load_upc USING (period_name)
    GROUP BY 1, 2
)
