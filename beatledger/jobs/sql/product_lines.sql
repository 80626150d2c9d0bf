-- uses: reporting_lines
SELECT * REPLACE (
    label(category, 'Uncategorised') AS category, label(division, 'Unassigned') AS division
)
FROM reporting_lines
WHERE product != ''
