-- uses: selling_zones
SELECT zone_name, zone_rank, zone_net::DOUBLE AS net, zone_outlets AS outlets FROM selling_zones
