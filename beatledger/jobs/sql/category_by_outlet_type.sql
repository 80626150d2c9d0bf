-- uses: ranked_categories, load_outlets
WITH kinds AS (
    SELECT outlet_type, row_number() OVER (ORDER BY count(*) DESC, outlet_type) AS type_rank
    FROM load_outlets GROUP BY 1
)
SELECT category, outlet_type, cat_rank, type_rank, coalesce(sum(net), 0)::DOUBLE AS net
FROM (SELECT *, unnest(generate_series(1, 7)) AS type_rank FROM ranked_categories)
JOIN kinds USING (type_rank)
LEFT JOIN product_lines USING (category, outlet_type)
WHERE cat_rank <= 8
GROUP BY 1, 2, 3, 4
