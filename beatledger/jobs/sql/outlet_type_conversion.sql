-- uses: visits
SELECT outlet_type, tc, pc, rounded(100 * pc, tc, 1) AS conv, sales::DOUBLE AS net,
    rounded(sales, greatest(pc, 1), 0) AS avg_order
FROM (
    SELECT outlet_type, count(*) AS tc, count(*) FILTER (productive) AS pc, sum(net) AS sales
    FROM visits GROUP BY 1
)
