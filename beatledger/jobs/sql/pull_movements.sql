-- uses: reporting_lines
WITH pulls AS (
    SELECT DISTINCT visit_id, src_file AS pull FROM reporting_lines WHERE visit_id IS NOT NULL
), states AS (
    SELECT pull, first(period_name ORDER BY src_file, src_row) AS period_name,
        first(zone_name ORDER BY src_file, src_row) AS zone_name,
        sum(net) AS net_after, sum(net) FILTER (src_file < pull) AS net_before
    FROM pulls JOIN reporting_lines USING (visit_id)
    WHERE src_file <= pull
    GROUP BY visit_id, pull
)
SELECT pull AS src_file, period_name, zone_name, count(*) - count(net_before) AS tc,
    count(*) FILTER (net_after > 0) - count(*) FILTER (net_before > 0) AS pc,
    sum(net_after - coalesce(net_before, 0))::DOUBLE AS net, count(net_before) AS amended,
    coalesce(sum(net_after - net_before), 0)::DOUBLE AS amended_net
FROM states
GROUP BY ALL
