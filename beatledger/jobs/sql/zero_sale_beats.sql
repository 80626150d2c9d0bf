-- uses: load_beat_coverage
SELECT count(beat) AS beats_total, count(beat) FILTER (sales <= 0) AS beats_zero
FROM (SELECT beat, sum(net) AS sales FROM load_beat_coverage GROUP BY 1)
