-- The distinct readable rows of geo_cities.
SELECT DISTINCT
    try_cast(trim(id) AS BIGINT) AS city_id,
    city,
    try_cast(replace(trim(lat), ',', '.') AS DOUBLE) AS city_lat,
    try_cast(replace(trim(lng), ',', '.') AS DOUBLE) AS city_lng
FROM geo_cities
WHERE regexp_full_match(trim(id), '[+-]?[0-9]+') AND city_id IS NOT NULL AND city <> ''
    AND city_lat BETWEEN -90 AND 90 AND city_lng BETWEEN -180 AND 180
