-- uses: monthly_trend
WITH staffed AS (
    SELECT *, present_days::DECIMAL(18,4) AS days
    FROM monthly_trend JOIN reporting_months USING (period_name)
    WHERE users_present > 0
), complete AS (
    SELECT *, row_number() OVER (ORDER BY month_no DESC) AS age
    FROM staffed m
    WHERE NOT EXISTS (
        FROM staffed other WHERE m.days * other.users_present < 0.7 * other.days * m.users_present
    )
), figures AS (
    SELECT age, period_name,
        unnest(['tc', 'pc', 'conv', 'net', 'vpd', 'spd']) AS metric,
        unnest([tc, pc, conv, net, vpd, spd])::DECIMAL(24,4) AS figure
    FROM complete
)
SELECT metric, p.period_name AS prev_month, c.period_name AS cur_month,
    p.figure::DOUBLE AS prev_value, c.figure::DOUBLE AS cur_value,
    CASE metric WHEN 'conv' THEN rounded(c.figure - p.figure, 1, 1)
        ELSE rounded(100 * (c.figure - p.figure), p.figure, 1) END AS delta,
    CASE metric WHEN 'conv' THEN 'points' ELSE 'percent' END AS delta_unit
FROM figures c JOIN figures p USING (metric)
WHERE c.age = 1 AND p.age = 2
