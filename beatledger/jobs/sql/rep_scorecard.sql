-- uses: visits, reporting_productivity
SELECT rep, zone_name, label(rep_level, 'Unassigned') AS rep_level, tc, pc,
    rounded(100 * pc, tc, 1) AS conv,
    v.net::DOUBLE AS net,
    coalesce(days, 0)::DOUBLE AS present_days,
    CASE WHEN days > 0 THEN rounded(tc, days, 1) ELSE 0 END AS vpd,
    CASE WHEN days > 0 THEN rounded(v.net, days, 0) ELSE 0 END AS spd,
    outlets
FROM (
    SELECT rep,
        arg_min(zone_name, visit_id) AS zone_name, arg_min(rep_level, visit_id) AS rep_level,
        count(*) AS tc, count(*) FILTER (productive) AS pc, sum(net) AS net,
        count(DISTINCT outlet_id) AS outlets
    FROM visits GROUP BY 1
) v
LEFT JOIN (SELECT rep, sum(present_days) AS days FROM reporting_productivity GROUP BY 1) USING (rep)
