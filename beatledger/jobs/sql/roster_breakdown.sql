-- uses: load_roster
SELECT 'designation' AS breakdown, designation AS label, count(*) AS n FROM load_roster GROUP BY 2
UNION ALL SELECT 'level', rep_level, count(*) FROM load_roster GROUP BY 2
UNION ALL (
    SELECT 'region', region_name, count(*) FROM load_roster WHERE is_active
    GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 14
)
UNION ALL SELECT 'total', 'active', count(*) FROM load_roster WHERE is_active
UNION ALL SELECT 'total', 'inactive', count(*) FROM load_roster WHERE NOT is_active
UNION ALL SELECT 'total', 'field', count(*) FROM load_roster WHERE is_field
