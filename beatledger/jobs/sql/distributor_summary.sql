-- uses: share_of_national
WITH leaders AS (
    SELECT row_number() OVER largest AS place,
        rounded(100 * sum(sales) OVER largest, sum(sales) OVER (), 1) AS share
    FROM (SELECT distributor, sum(net) AS sales FROM load_visit_lines GROUP BY 1)
    WINDOW largest AS (ORDER BY sales DESC, distributor)
)
SELECT count(DISTINCT distributor) AS distributors, count(DISTINCT shop) AS outlets,
    count(DISTINCT visit_id) AS visits, count(DISTINCT beat) AS beats,
    count(DISTINCT product) AS skus, count(DISTINCT rep) AS reps,
    coalesce(sum(net), 0)::DOUBLE AS net,
    coalesce(strftime(min(visit_date), '%d %b %Y'), '') AS date_from,
    coalesce(strftime(max(visit_date), '%d %b %Y'), '') AS date_to,
    coalesce((SELECT share FROM leaders WHERE place = 5), 0) AS top5_share,
    coalesce((SELECT share FROM leaders WHERE place = 10), 0) AS top10_share,
    (FROM share_of_national) AS coverage_of_national
FROM load_visit_lines
