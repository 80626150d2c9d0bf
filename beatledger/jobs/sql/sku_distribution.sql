-- uses: distributed_skus, product_sales
SELECT product, place AS rank_no, calls::DOUBLE AS total_upc, reps, monthly::DOUBLE[] AS by_month,
    coalesce(category, 'Uncategorised') AS category,
    (SELECT count(*) FROM distributed_skus) AS sku_count
FROM distributed_skus LEFT JOIN product_sales USING (product)
WHERE place <= 150
