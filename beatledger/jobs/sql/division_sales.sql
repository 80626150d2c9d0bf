-- uses: product_lines
SELECT division, row_number() OVER (ORDER BY sum(net) DESC, division) AS rank_no,
    sum(net)::DOUBLE AS net
FROM product_lines
GROUP BY 1
