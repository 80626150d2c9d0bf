-- uses: load_order_lines
WITH all_visits AS (
    SELECT first(order_ts ORDER BY src_file, src_row) FILTER (order_ts IS NOT NULL) AS ordered,
        first(period_name ORDER BY src_file, src_row) FILTER (period_name IS NOT NULL) AS booked,
        sum(net) AS net
    FROM load_order_lines
    WHERE visit_id IS NOT NULL
    GROUP BY visit_id
), dated AS (
    SELECT *, [n FOR n IN range(12) IF monthname(ordered + to_months(n::INT)) = booked][1]::INT AS late
    FROM all_visits
)
SELECT coalesce(strftime(ordered + to_months(late), '%Y-%m'), 'Unknown') AS booked_month,
    coalesce(strftime(ordered, '%Y-%m'), 'Unknown') AS order_month, late AS months_late,
    count(*) AS tc, count(*) FILTER (net > 0) AS pc, sum(net)::DOUBLE AS net
FROM dated
GROUP BY ALL
