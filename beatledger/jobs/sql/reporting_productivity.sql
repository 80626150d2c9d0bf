-- uses: load_productivity, reporting_months
SELECT * FROM load_productivity SEMI JOIN reporting_months USING (period_name)
