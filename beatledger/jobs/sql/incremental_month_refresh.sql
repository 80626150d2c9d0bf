-- uses: visits
SELECT period_name, rep, count(*) AS tc, count(*) FILTER (productive) AS pc, sum(net)::DOUBLE AS net
FROM visits
GROUP BY 1, 2
