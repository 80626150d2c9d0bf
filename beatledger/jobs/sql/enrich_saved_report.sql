-- uses: rep_scorecard, rep_manager
SELECT rep, zone_name, tc, pc, net,
    CASE WHEN EXISTS (FROM upc_pivot) THEN coalesce(manager, 'Unmapped') END AS manager,
    CASE WHEN EXISTS (FROM upc_pivot) THEN coalesce(skus, 0) END AS skus
FROM rep_scorecard LEFT JOIN rep_manager USING (rep)
