-- uses: visits, reporting_productivity
SELECT *,
    (
        SELECT min(p.rep) FROM reporting_productivity p
        WHERE regexp_replace(lower(p.rep), '[\s\p{Z}]', '', 'g')
            = regexp_replace(lower(v.rep), '[\s\p{Z}]', '', 'g')
    ) AS likely_name
FROM (
    SELECT rep, count(*) AS tc, count(*) FILTER (productive) AS pc, sum(net)::DOUBLE AS net
    FROM visits ANTI JOIN reporting_productivity USING (rep)
    GROUP BY 1
) v
