-- uses: zone_mart of extended_log
SELECT * FROM zone_mart_of_extended_log
