-- uses: shops
SELECT * REPLACE (net::DOUBLE AS net, units::DOUBLE AS units) FROM shops
