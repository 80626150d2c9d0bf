SELECT src_file, src_row, visit_id, outlet_id, period_name,
    moment(order_date) AS order_ts,
    text(rep) AS rep,
    text(rep_level) AS rep_level,
    label(zone_name, 'Unmapped') AS zone_name,
    text(region_name) AS region_name,
    label(outlet_type, 'Untagged') AS outlet_type,
    text(product) AS product,
    text(category) AS category,
    text(division) AS division,
    number(qty) AS qty,
    number(net) AS net,
    text(reason_cat) AS reason_cat,
    text(reason) AS reason
FROM order_lines
