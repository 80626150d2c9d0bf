-- uses: load_outlets, product_lines, load_roster, zero_sale_beats, no_sale_visits
SELECT count(*) FILTER (outlet_type = 'Untagged') AS outlets_untagged,
    rounded(100 * count(*) FILTER (outlet_type = 'Untagged'), count(*), 1) AS outlets_untagged_pct,
    count(*) FILTER (channel = 'MT') AS mt_outlets,
    (SELECT count(*) FROM product_lines WHERE category = 'Uncategorised') AS lines_uncategorised,
    (SELECT count(*) FROM load_roster WHERE designation = 'Unassigned') AS users_no_designation,
    (SELECT beats_total FROM zero_sale_beats) AS beats_total,
    (SELECT beats_zero FROM zero_sale_beats) AS beats_zero,
    (SELECT count(*) FROM no_sale_visits WHERE reason = 'Not recorded') AS reason_blank
FROM load_outlets
