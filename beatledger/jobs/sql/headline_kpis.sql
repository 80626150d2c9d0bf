-- uses: visits, load_roster, load_outlets, load_beats, reporting_productivity
SELECT * EXCLUDE (ordered_lines) REPLACE (present_days::DOUBLE AS present_days, net::DOUBLE AS net),
    rounded(100 * pc, tc, 1) AS conv,
    rounded(tc, present_days, 1) AS visits_per_day,
    rounded(100 * outlets_visited, outlets, 1) AS coverage_pct,
    rounded(100 * outlets_ordered, outlets, 1) AS billed_pct,
    rounded(net, pc, 0) AS avg_order,
    rounded(net, present_days, 0) AS sales_per_day,
    rounded(ordered_lines, pc, 2) AS lines_per_pc
FROM (
    SELECT (SELECT count(*) FROM load_roster) AS users_total,
        (SELECT count(*) FROM load_roster WHERE is_active) AS users_active,
        (SELECT count(*) FROM load_roster WHERE is_active AND is_field) AS users_field,
        (SELECT count(*) FROM load_outlets) AS outlets,
        (SELECT count(*) FROM load_beats) AS beats,
        (SELECT count(*) FROM load_beats WHERE is_active) AS beats_active,
        (SELECT coalesce(sum(present_days), 0) FROM reporting_productivity) AS present_days,
        count(*) AS tc,
        count(*) FILTER (productive) AS pc,
        coalesce(sum(net), 0) AS net,
        coalesce(sum(line_count), 0)::BIGINT AS line_count,
        count(DISTINCT outlet_id) AS outlets_visited,
        count(DISTINCT outlet_id) FILTER (productive) AS outlets_ordered,
        sum(line_count) FILTER (productive) AS ordered_lines
    FROM visits
)
