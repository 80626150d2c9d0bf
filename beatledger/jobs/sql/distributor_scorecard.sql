-- uses: load_visit_lines
SELECT distributor, sales::DOUBLE AS net, units, visits, outlets, beats, skus, reps,
    rounded(sales, visits, 0) AS avg_order,
    rounded(sales, outlets, 0) AS per_outlet,
    rounded(100 * sales, sum(sales) OVER (), 1) AS share_pct,
    top_sku
FROM (
    SELECT distributor, sum(net) AS sales, sum(units)::DOUBLE AS units,
        count(DISTINCT visit_id) AS visits, count(DISTINCT shop) AS outlets,
        count(DISTINCT beat) AS beats, count(DISTINCT product) AS skus, count(DISTINCT rep) AS reps,
        first(product ORDER BY product_net DESC, product) AS top_sku
    FROM (
        SELECT *, sum(net) OVER (PARTITION BY distributor, product) AS product_net
        FROM load_visit_lines
    )
    GROUP BY 1
)
