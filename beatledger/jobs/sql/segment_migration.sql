-- uses: load_visit_lines
WITH snapshots AS (
    SELECT max(visit_date) AS as_of FROM load_visit_lines GROUP BY date_trunc('month', visit_date)
), standings AS (
    SELECT shop, as_of, sum(net) AS sales,
        CASE WHEN as_of - min(visit_date) <= 30 THEN 'New'
            WHEN as_of - max(visit_date) <= 30 THEN 'Active'
            WHEN as_of - max(visit_date) <= 60 THEN 'At risk' ELSE 'Churned' END AS seg
    FROM load_visit_lines JOIN snapshots ON visit_date <= as_of
    GROUP BY 1, 2
)
SELECT as_of, prev_seg, seg, count(*) AS shops, sum(sales)::DOUBLE AS net
FROM (
    SELECT *, lag(seg, 1, 'Unseen') OVER (PARTITION BY shop ORDER BY as_of) AS prev_seg
    FROM standings
)
GROUP BY 1, 2, 3
