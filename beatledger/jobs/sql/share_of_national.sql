-- uses: load_visit_lines, visits
SELECT CASE WHEN whole != 0 THEN rounded(100 * part, whole, 1) END AS share
FROM (SELECT (SELECT sum(net) FROM load_visit_lines) AS part, sum(net) AS whole FROM visits)
