-- uses: pivot_rows
SELECT src_file, src_row,
    unnest(['April', 'May', 'June', 'July', 'August']) AS period_name,
    manager, rep_code, rep, product,
    unnest(by_month) AS upc
FROM pivot_rows
