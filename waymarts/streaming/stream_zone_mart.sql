-- uses: zone_mart
SELECT * FROM zone_mart
