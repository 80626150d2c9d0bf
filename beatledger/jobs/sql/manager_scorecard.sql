-- uses: rep_scorecard, rep_manager
WITH teams AS (
    SELECT coalesce(manager, 'Unmapped') AS manager, count(*) AS reps,
        sum(tc)::BIGINT AS tc, sum(pc)::BIGINT AS pc, sum(outlets)::BIGINT AS outlets,
        sum(net::DECIMAL(24,4)) AS sales, sum(present_days::DECIMAL(24,4)) AS days
    FROM rep_scorecard LEFT JOIN rep_manager USING (rep)
    GROUP BY 1
), ranges AS (
    SELECT m.manager, count(DISTINCT product) AS products
    FROM pivot_rows JOIN rep_manager m USING (rep)
    WHERE total > 0
    GROUP BY 1
)
SELECT manager, reps, tc, pc, rounded(100 * pc, tc, 1) AS conv, sales::DOUBLE AS net,
    days::DOUBLE AS present_days, outlets, coalesce(products, 0) AS skus,
    rounded(tc, days, 1) AS vpd, rounded(sales, days, 0) AS spd, rounded(sales, pc, 0) AS avg_order,
    (sum(if(manager = 'Unmapped', 0, reps)) OVER ())::BIGINT AS mapped_reps,
    (sum(if(manager = 'Unmapped', reps, 0)) OVER ())::BIGINT AS unmapped_reps
FROM teams LEFT JOIN ranges USING (manager)
