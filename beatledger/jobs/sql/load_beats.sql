SELECT src_file, src_row,
    text(unwrapped(beat)) AS beat,
    coalesce(lower(unwrapped(is_active)) = 'true', false) AS is_active,
    number(unwrapped(mapped_outlets)) AS mapped_outlets
FROM beats
