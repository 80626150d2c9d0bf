-- uses: load_outlets, visits
SELECT outlet_id, zone_name, outlet_type,
    EXISTS (FROM visits v WHERE v.outlet_id = o.outlet_id) AS visited,
    EXISTS (FROM visits v WHERE v.outlet_id = o.outlet_id AND productive) AS ordered
FROM load_outlets o
