-- uses: distributed_skus, last_complete_month
WITH moves AS (
    SELECT product, earlier::DOUBLE AS first_upc, later::DOUBLE AS last_upc,
        (later - earlier)::DOUBLE AS delta
    FROM (
        SELECT product, monthly[1] AS earlier, monthly[(FROM last_complete_month)] AS later
        FROM distributed_skus
    )
)
SELECT 'gaining' AS direction, row_number() OVER (ORDER BY delta DESC, product) AS rank_no, *
FROM moves WHERE delta > 0 QUALIFY rank_no <= 12
UNION ALL
SELECT 'fading', row_number() OVER (ORDER BY delta, product) AS rank_no, *
FROM moves WHERE delta < 0 QUALIFY rank_no <= 12
