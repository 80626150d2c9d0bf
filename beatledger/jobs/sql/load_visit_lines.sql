SELECT src_file, src_row, visit_id,
    CASE WHEN regexp_full_match(visit_date, '\d\d?/\d\d?/\d{4}') AND visit_date NOT LIKE '%/0000'
        THEN try_strptime(visit_date, '%d/%m/%Y')::DATE END AS visit_date,
    text(rep) AS rep,
    label(distributor, 'Unmapped') AS distributor,
    text(beat) AS beat,
    text(shop) AS shop,
    text(product) AS product,
    number(units) AS units,
    number(net) AS net
FROM (
    SELECT * FROM visit_lines
    QUALIFY row_number() OVER (
        PARTITION BY visit_id, visit_date, rep, distributor, beat, shop, product, units, net
        ORDER BY src_file, src_row
    ) = 1
)
