-- The distance from every valid position in any table to every usable city.
-- uses: event_log, load_cities_csv
SELECT lat, lon, city_id, city, city_timezone,
    2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(city_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(city_lat)) * pow(sin(radians(city_lng - lon) / 2), 2)
    ))) AS distance_km
FROM (SELECT lat, lon FROM event_log UNION SELECT lat, lon FROM user_positions), load_cities_csv
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
