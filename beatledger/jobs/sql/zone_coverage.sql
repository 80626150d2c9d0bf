-- uses: flagged_outlets
SELECT *,
    rounded(100 * visited, outlets, 1) AS visited_pct,
    rounded(100 * ordered, outlets, 1) AS ordered_pct,
    (SELECT coalesce(sum(net), 0) FROM visits v WHERE v.zone_name = z.zone_name)::DOUBLE AS net
FROM (
    SELECT zone_name, count(*) AS outlets, count(*) FILTER (visited) AS visited,
        count(*) FILTER (ordered) AS ordered
    FROM flagged_outlets GROUP BY 1
) z
