-- The nearest city of every valid position.
-- uses: city_distances
SELECT lat, lon, city, city_timezone, distance_km
FROM city_distances
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, city_id, city) = 1
