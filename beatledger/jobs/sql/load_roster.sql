SELECT src_file, src_row,
    text(unwrapped(rep)) AS rep,
    label(unwrapped(designation), 'Unassigned') AS designation,
    label(unwrapped(rep_level), 'Unassigned') AS rep_level,
    label(unwrapped(region_name), 'Unmapped') AS region_name,
    coalesce(lower(unwrapped(is_active)) = 'true', false) AS is_active,
    coalesce(lower(unwrapped(is_field)) = 'true', false) AS is_field,
    moment(unwrapped(joined_on)) AS joined_ts
FROM roster
