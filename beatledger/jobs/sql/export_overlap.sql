SELECT visit_id, count(DISTINCT src_file) AS n_files,
    min(src_file) AS first_file, max(src_file) AS last_file,
    count(DISTINCT src_file) = (SELECT count(DISTINCT src_file) FROM order_lines) AS in_all_files
FROM order_lines
WHERE visit_id IS NOT NULL
GROUP BY 1
HAVING n_files > 1
