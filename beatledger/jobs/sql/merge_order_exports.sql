-- uses: load_order_lines
SELECT src_file, src_row, visit_id, period_name, product, qty, net
FROM load_order_lines
QUALIFY visit_id IS NULL OR src_file = max(src_file) OVER (PARTITION BY visit_id)
