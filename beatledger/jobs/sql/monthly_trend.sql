-- uses: visits, reporting_productivity
SELECT period_name,
    coalesce(v.tc, 0) AS tc,
    coalesce(v.pc, 0) AS pc,
    rounded(100 * v.pc, v.tc, 1) AS conv,
    coalesce(v.net, 0)::DOUBLE AS net,
    coalesce(p.users, 0) AS users_present,
    coalesce(p.days, 0)::DOUBLE AS present_days,
    rounded(v.tc, p.days, 1) AS vpd,
    rounded(v.net, p.days, 0) AS spd
FROM reporting_months
LEFT JOIN (
    SELECT period_name, count(*) AS tc, count(*) FILTER (productive) AS pc, sum(net) AS net
    FROM visits GROUP BY 1
) v USING (period_name)
LEFT JOIN (
    SELECT period_name, count(*) FILTER (present_days > 0) AS users, sum(present_days) AS days
    FROM reporting_productivity GROUP BY 1
) p USING (period_name)
