-- uses: visits
SELECT * REPLACE (net::DOUBLE AS net) FROM visits
