-- uses: visits
SELECT period_name, zone_name, count(*) AS tc, count(*) FILTER (productive) AS pc,
    rounded(100 * count(*) FILTER (productive), count(*), 1) AS conv, sum(net)::DOUBLE AS net
FROM visits
GROUP BY 1, 2
