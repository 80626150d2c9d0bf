-- uses: no_sale_visits
WITH listed AS (
    SELECT zone_name,
        row_number() OVER (PARTITION BY zone_name ORDER BY count(*) DESC, reason) AS rank_no,
        reason, count(*) AS n
    FROM no_sale_visits
    GROUP BY zone_name, reason
    QUALIFY rank_no <= 3
)
SELECT * FROM listed JOIN (
    SELECT zone_name, row_number() OVER (ORDER BY sum(n) DESC, zone_name) AS zone_rank
    FROM listed GROUP BY 1
) USING (zone_name)
