-- uses: load_order_lines, reporting_months
SELECT * FROM load_order_lines SEMI JOIN reporting_months USING (period_name)
