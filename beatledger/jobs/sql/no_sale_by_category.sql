-- uses: no_sale_visits
SELECT reason_cat, count(*) AS n, (SELECT count(*) FROM no_sale_visits) AS no_sale_total
FROM no_sale_visits
GROUP BY 1
