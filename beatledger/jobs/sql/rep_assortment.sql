-- uses: last_complete_month
SELECT rep,
    first(manager ORDER BY src_file, src_row) AS manager,
    count(DISTINCT product) FILTER (total > 0) AS skus,
    count(DISTINCT product) FILTER (lately > 0) AS skus_last,
    (sum(total) FILTER (total > 0))::DOUBLE AS upc,
    first(product ORDER BY total DESC, product) AS top_sku,
    rounded(100 * max(total), sum(total) FILTER (total > 0), 1) AS top_share
FROM (SELECT *, by_month[(FROM last_complete_month)] AS lately FROM pivot_rows)
GROUP BY 1
HAVING max(total) > 0
