-- uses: lapsed_worklist
SELECT * EXCLUDE (seg, last_label) FROM lapsed_worklist WHERE seg = 'Churned'
