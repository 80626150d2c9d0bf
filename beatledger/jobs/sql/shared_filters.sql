-- uses: rep_scorecard, zone_coverage, category_whitespace
-- uses: monthly_trend, rep_assortment, lapsed_worklist
SELECT 'rep_scorecard' AS section_name, rep AS row_label FROM rep_scorecard WHERE zone_name = 'West'
UNION ALL SELECT 'zone_coverage', zone_name FROM zone_coverage WHERE zone_name = 'West'
UNION ALL SELECT 'category_whitespace', category FROM category_whitespace WHERE zone_name = 'West'
UNION ALL SELECT 'monthly_trend', period_name FROM monthly_trend
UNION ALL SELECT 'rep_assortment', rep FROM rep_assortment
UNION ALL SELECT 'lapsed_worklist', shop FROM lapsed_worklist WHERE seg = 'Churned'
