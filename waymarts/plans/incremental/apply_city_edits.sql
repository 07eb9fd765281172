-- uses: geocode_events, usable_cities
WITH edited AS (
    SELECT city_id, city, if(city = 'Ondavale', -27.8, city_lat) AS city_lat,
        if(city = 'Ondavale', 153.0, city_lng) AS city_lng
    FROM usable_cities
    WHERE city <> 'Tarnhollow'
    UNION ALL
    SELECT 41, 'Ashenvoy', -33.95, 150.9
), nearest AS (
    SELECT lat, lon, city AS new_zone_id,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(city_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(city_lat)) * pow(sin(radians(city_lng - lon) / 2), 2)
        ))) AS new_km
    FROM (SELECT DISTINCT lat, lon FROM geocode_events), edited
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY new_km, city_id, city) = 1
)
SELECT date_trunc('week', date)::TIMESTAMP AS week, city AS old_zone_id, new_zone_id,
    count(*) AS event_count, avg(new_km) AS mean_km
FROM geocode_events JOIN nearest USING (lat, lon)
GROUP BY ALL
