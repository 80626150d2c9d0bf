-- uses: load_visit_lines
SELECT product, row_number() OVER (ORDER BY sum(net) DESC, product) AS rank_no,
    sum(net)::DOUBLE AS net, sum(units)::DOUBLE AS units,
    count(DISTINCT shop) AS outlets, count(DISTINCT distributor) AS distributors,
    rounded(sum(units), count(DISTINCT shop), 1) AS per_outlet
FROM load_visit_lines
GROUP BY 1
QUALIFY rank_no <= 40
