-- uses: shops, visits
WITH linked AS (
    SELECT shop, arg_max(outlet_id, visit_id) AS outlet_id
    FROM load_visit_lines JOIN visits USING (visit_id)
    WHERE outlet_id IS NOT NULL
    GROUP BY 1
), unseen AS (
    SELECT outlet_id, order_ts::DATE AS order_day, net AS sales
    FROM visits ANTI JOIN load_visit_lines USING (visit_id)
    WHERE productive
)
SELECT shop, outlet_id, seg, last_date, count(*) AS missed_orders,
    sum(sales)::DOUBLE AS missed_net, max(order_day) AS latest_date
FROM shops JOIN linked USING (shop) JOIN unseen USING (outlet_id)
WHERE seg IN ('At risk', 'Churned') AND shop != '' AND order_day > last_date
GROUP BY 1, 2, 3, 4
