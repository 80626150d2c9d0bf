SELECT src_file, src_row,
    monthname(TRY_CAST(
        '2000-' || regexp_extract(src_file, '\d\d-(\d\d)-\d\d_to_', 1) || '-01' AS DATE
    )) AS period_name,
    text(rep) AS rep,
    text(zone_name) AS zone_name,
    text(region_name) AS region_name,
    label(position_name, 'Unassigned') AS position_name,
    user_status,
    number(tc) AS tc,
    number(pc) AS pc,
    number(present_days) AS present_days,
    number(absent_days) AS absent_days,
    number(retailing_days) AS retailing_days,
    number(total_days) AS total_days
FROM productivity
