SELECT src_file, src_row, beat, text(zone_name) AS zone_name, number(net) AS net
FROM beat_coverage
