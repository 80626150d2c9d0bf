-- uses: reporting_months, reporting_productivity
WITH attendance AS (
    SELECT period_name, month_no, count(*) FILTER (present_days > 0) AS reps,
        coalesce(sum(present_days), 0) AS days
    FROM reporting_months LEFT JOIN reporting_productivity USING (period_name)
    GROUP BY ALL
), judged AS (
    SELECT *, reps > 0 AND NOT EXISTS (
        FROM attendance other
        WHERE m.days * greatest(other.reps, 1) < 0.7 * if(other.reps > 0, other.days, 0) * m.reps
    ) AS complete
    FROM attendance m
)
SELECT period_name, reps AS users_present, days::DOUBLE AS present_days,
    if(reps > 0, days::DOUBLE / reps, 0) AS days_per_rep, NOT complete AS is_partial,
    CASE WHEN complete AND (SELECT count(*) FROM judged WHERE complete) > 1 THEN
        ['current', 'previous'][row_number() OVER (PARTITION BY complete ORDER BY month_no DESC)]
    END AS trend_role
FROM judged
