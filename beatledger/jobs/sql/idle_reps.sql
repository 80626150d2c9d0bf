-- uses: visits, load_roster
SELECT row_number() OVER (ORDER BY rep) AS rank_no, rep, count(*) OVER () AS idle_total
FROM load_roster
WHERE is_active AND is_field AND rep NOT IN (SELECT rep FROM visits)
QUALIFY rank_no <= 40
