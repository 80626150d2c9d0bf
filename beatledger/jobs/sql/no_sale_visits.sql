-- uses: visits
SELECT zone_name,
    label(reason_cat, 'Not recorded') AS reason_cat,
    label(reason, 'Not recorded') AS reason
FROM visits
WHERE net <= 0
