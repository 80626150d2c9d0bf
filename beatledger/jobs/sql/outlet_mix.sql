-- uses: load_outlets
SELECT 'type' AS breakdown, outlet_type AS label, count(*) AS n FROM load_outlets GROUP BY 2
UNION ALL SELECT 'zone', zone_name, count(*) FROM load_outlets GROUP BY 2
UNION ALL SELECT 'channel', channel, count(*) FROM load_outlets GROUP BY 2
UNION ALL SELECT 'total', 'all', count(*) FROM load_outlets
UNION ALL SELECT 'total', 'untagged', count(*) FROM load_outlets WHERE outlet_type = 'Untagged'
