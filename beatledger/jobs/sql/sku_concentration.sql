-- uses: distributed_skus
SELECT count(*) AS sku_count,
    coalesce(sum(calls), 0)::DOUBLE AS total_upc,
    rounded(100 * sum(calls) FILTER (place <= 10), sum(calls), 1) AS top10_share,
    rounded(100 * sum(calls) FILTER (place <= 25), sum(calls), 1) AS top25_share
FROM distributed_skus
