-- uses: load_visit_lines
SELECT *,
    CASE WHEN tenure_days <= 30 THEN 'New' WHEN days_since <= 30 THEN 'Active'
        WHEN days_since <= 60 THEN 'At risk' ELSE 'Churned' END AS seg
FROM (
    SELECT shop, min(visit_date) AS first_date, max(visit_date) AS last_date,
        (as_of - min(visit_date))::INT AS tenure_days,
        (as_of - max(visit_date))::INT AS days_since,
        count(DISTINCT visit_id) AS visits, count(DISTINCT product) AS skus,
        sum(net) AS net, sum(units) AS units,
        last(rep ORDER BY src_file, src_row) AS rep,
        last(distributor ORDER BY src_file, src_row) AS distributor,
        last(beat ORDER BY src_file, src_row) AS beat
    FROM (SELECT *, max(visit_date) OVER () AS as_of FROM load_visit_lines)
    WHERE as_of IS NOT NULL
    GROUP BY shop, as_of
)
