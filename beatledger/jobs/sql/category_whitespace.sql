-- uses: category_zone_matrix
-- In whole numbers: amounts in ten-thousandths, shares and the gap g / n in tenths of a point.
WITH amounts AS (
    SELECT *,
        (cat_net::DECIMAL(24,4) * 10000)::HUGEINT AS c,
        (zone_net * 10000)::HUGEINT AS z,
        (SELECT sum(net) * 10000 FROM product_lines)::HUGEINT AS n
    FROM category_zone_matrix JOIN selling_zones USING (zone_name)
), cells AS (
    SELECT *, nearest(z * g, n * 10000000)::DOUBLE AS upside
    FROM (SELECT *, 1000 * c - round(share_pct * 10)::HUGEINT * n AS g FROM amounts)
)
SELECT category, zone_name,
    row_number() OVER (ORDER BY upside DESC, cat_rank, zone_rank) AS rank_no,
    share_pct AS zone_share,
    nearest(1000 * c, n) / 10 AS national_share,
    nearest(g, n) / 10 AS gap,
    net, outlets, upside
FROM cells
WHERE cat_rank <= 18 AND n != 0
    AND 1000 * c * sign(n) >= 15 * abs(n)
    AND 100 * z * sign(n) >= 3 * abs(n)
    AND g * sign(n) > 15 * abs(n)
QUALIFY rank_no <= 24
