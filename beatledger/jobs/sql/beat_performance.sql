-- uses: load_visit_lines
SELECT beat, distributor,
    row_number() OVER (ORDER BY sum(net) DESC, beat, distributor) AS rank_no,
    sum(net)::DOUBLE AS net, count(DISTINCT shop) AS outlets,
    count(DISTINCT visit_id) AS visits, count(DISTINCT product) AS skus
FROM load_visit_lines
GROUP BY 1, 2
QUALIFY rank_no <= 60
