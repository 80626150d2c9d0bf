-- uses: load_visit_lines
SELECT count(*) FILTER (n = 1) AS once, count(*) FILTER (n = 2) AS twice,
    count(*) FILTER (n >= 3) AS thrice_plus, count(*) AS shops,
    rounded(100 * count(*) FILTER (n != 1), count(*), 1) AS repeat_pct
FROM (SELECT count(DISTINCT visit_id) AS n FROM load_visit_lines GROUP BY shop)
