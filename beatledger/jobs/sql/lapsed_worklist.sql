-- uses: shops
SELECT shop, row_number() OVER (ORDER BY shops.net DESC, shop) AS rank_no,
    rep, distributor, beat, seg, days_since, visits, rounded(shops.net, 1, 0) AS net, skus,
    strftime(last_date, '%d %b') AS last_label
FROM shops
WHERE seg IN ('At risk', 'Churned')
