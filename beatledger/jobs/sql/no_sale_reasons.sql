-- uses: no_sale_visits
SELECT reason,
    row_number() OVER (ORDER BY sum(times) DESC, reason) AS rank_no,
    sum(times)::BIGINT AS n,
    first(reason_cat ORDER BY times DESC, reason_cat) AS reason_cat
FROM (SELECT reason, reason_cat, count(*) AS times FROM no_sale_visits GROUP BY 1, 2)
GROUP BY reason
QUALIFY rank_no <= 14
