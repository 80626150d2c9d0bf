-- uses: rep_scorecard
SELECT rep, row_number() OVER (ORDER BY net DESC, rep) AS rank_no, tc, pc, conv, net,
    count(*) OVER () AS match_count, (SELECT count(*) FROM rep_scorecard) AS table_count
FROM rep_scorecard
WHERE contains(lower(rep), 'a') AND zone_name = 'West'
