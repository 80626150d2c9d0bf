-- uses: visits, rep_manager
SELECT coalesce(zone_name, '') AS zone_name, coalesce(period_name, '') AS period_name,
    coalesce(team, '') AS manager, tc, pc, rounded(100 * pc, tc, 1) AS conv, net, outlets
FROM (
    SELECT zone_name, period_name, team, count(*) AS tc, count(*) FILTER (productive) AS pc,
        sum(net)::DOUBLE AS net, count(DISTINCT outlet_id) AS outlets
    FROM (
        SELECT *, coalesce(manager, 'Unmapped') AS team
        FROM visits LEFT JOIN rep_manager USING (rep)
    )
    GROUP BY CUBE (zone_name, period_name, team)
)
WHERE tc > 0
