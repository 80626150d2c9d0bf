-- uses: flagged_outlets
SELECT *, rounded(100 * ordered, outlets, 1) AS ordered_pct
FROM (
    SELECT outlet_type, count(*) AS outlets, count(*) FILTER (ordered) AS ordered
    FROM flagged_outlets GROUP BY 1
)
