-- uses: load_order_lines, reporting_lines, visits
SELECT period_name, sum(net)::DOUBLE AS net,
    count(DISTINCT (visit_id, src_file)) FILTER (stale) AS stale_copies,
    sum(if(stale, net, 0))::DOUBLE AS stale_net,
    rounded(100 * sum(if(stale, net, 0)), sum(net), 1) AS stale_pct
FROM (
    SELECT visit_id, src_file, v.period_name, l.net, src_file < latest_file AS stale
    FROM reporting_lines l
    JOIN visits v USING (visit_id)
    JOIN (SELECT visit_id, max(src_file) AS latest_file FROM load_order_lines GROUP BY 1)
        USING (visit_id)
)
GROUP BY 1
