-- uses: visits, reporting_productivity
SELECT 'net' AS check_name, a::DOUBLE AS lhs, b::DOUBLE AS rhs, (a - b)::DOUBLE AS diff,
    abs(a - b) < 1 AS ok
FROM (
    SELECT coalesce(sum(net), 0) AS a, (SELECT coalesce(sum(net), 0) FROM reporting_lines) AS b
    FROM visits
)
UNION ALL
SELECT 'conversion', a, b, a - b, round(abs(a - b), 11) <= 1
FROM (
    SELECT (SELECT coalesce(avg(100 * productive::INT), 0) FROM visits) AS a,
        coalesce(100 * sum(pc) / nullif(sum(tc), 0), 0) AS b
    FROM reporting_productivity
)
