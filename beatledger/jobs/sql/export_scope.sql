-- uses: visits, pivot_rows, load_visit_lines
SELECT zone_name, count(DISTINCT rep) AS reps,
    count(DISTINCT rep) FILTER (in_pivot) AS reps_in_pivot,
    count(DISTINCT rep) FILTER (in_lines) AS reps_in_lines,
    sum(net)::DOUBLE AS net, sum(covered)::DOUBLE AS net_covered,
    rounded(100 * sum(covered), sum(net), 1) AS covered_pct
FROM (
    SELECT *,
        rep IN (SELECT rep FROM pivot_rows) AS in_pivot,
        rep IN (SELECT rep FROM load_visit_lines) AS in_lines,
        if(visit_id IN (SELECT visit_id FROM visit_lines), net, 0) AS covered
    FROM visits
)
GROUP BY 1
