WITH cells AS (
    SELECT 'order_lines' AS table_name, src_file, text(order_date) AS cell FROM order_lines
    UNION ALL SELECT 'roster', src_file, text(unwrapped(joined_on)) FROM roster
    UNION ALL SELECT 'visit_lines', src_file, text(visit_date) FROM visit_lines
), formats(place, name, shape) AS (
    VALUES (1, 'iso', '\d{4}-\d\d-\d\d'),
        (2, 'month_first', '\d\d?/\d\d?/\d{4}'),
        (3, 'day_first', '\d\d?/\d\d?/\d{4}'),
        (4, 'named', '\d\d?-[A-Za-z]{3}-\d{4}')
), readings AS (
    SELECT table_name, src_file, cell, place, name,
        CASE WHEN regexp_full_match(cell, shape || '( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND NOT contains(cell, '0000') THEN CASE name
                WHEN 'iso' THEN try_strptime(split_part(cell, ' ', 1), '%Y-%m-%d')
                WHEN 'month_first' THEN try_strptime(split_part(cell, ' ', 1), '%m/%d/%Y')
                WHEN 'day_first' THEN try_strptime(split_part(cell, ' ', 1), '%d/%m/%Y')
                ELSE try_strptime(split_part(cell, ' ', 1), '%d-%b-%Y')
            END::DATE
        END AS found
    FROM cells, formats
), tallies AS (
    SELECT table_name, src_file, place, name, count(nullif(cell, '')) AS filled,
        count(found) AS parsed, min(found) AS first_date, max(found) AS last_date
    FROM readings
    GROUP BY ALL
)
SELECT table_name, src_file, CASE WHEN parsed > 0 THEN name END AS format_name, filled, parsed,
    parsed > 0 AND count(*) OVER (PARTITION BY table_name, src_file, parsed) > 1 AS ambiguous,
    first_date, last_date
FROM tallies
QUALIFY row_number() OVER (
    PARTITION BY table_name, src_file
    ORDER BY parsed DESC, table_name = 'visit_lines' AND name = 'day_first' DESC, place
) = 1
