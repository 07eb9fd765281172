-- uses: current_city, nearest_city
SELECT user_id, lat, lon, source, city, city_timezone
FROM (
    SELECT user_id, lat, lon, 'stored' AS source FROM user_positions
    UNION ALL
    SELECT user_id, lat, lon, 'message' FROM current_city
)
JOIN nearest_city USING (lat, lon)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY source = 'message') = 1
