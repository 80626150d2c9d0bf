-- Ids spread along the links, but only those that are the smallest of every name that they have.
WITH RECURSIVE links AS (
    SELECT DISTINCT shop, outlet_id
    FROM (SELECT DISTINCT visit_id, text(shop) AS shop FROM visit_lines)
    JOIN (SELECT DISTINCT visit_id, outlet_id FROM order_lines) USING (visit_id)
    WHERE shop != '' AND outlet_id IS NOT NULL
), reached (outlet_id, origin) AS (
    SELECT outlet_id, outlet_id
    FROM (SELECT *, min(outlet_id) OVER (PARTITION BY shop) AS smallest FROM links)
    GROUP BY 1
    HAVING min(smallest) = outlet_id
    UNION
    SELECT b.outlet_id, origin
    FROM reached r JOIN links a ON a.outlet_id = r.outlet_id JOIN links b ON b.shop = a.shop
)
SELECT DISTINCT shop, group_id,
    count(DISTINCT shop) OVER (PARTITION BY group_id) AS group_shops,
    count(DISTINCT outlet_id) OVER (PARTITION BY group_id) AS group_outlets
FROM links
JOIN (SELECT outlet_id, min(origin) AS group_id FROM reached GROUP BY 1) USING (outlet_id)
