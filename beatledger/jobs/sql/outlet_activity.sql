-- uses: flagged_outlets
SELECT * FROM flagged_outlets WHERE outlet_id IS NOT NULL
