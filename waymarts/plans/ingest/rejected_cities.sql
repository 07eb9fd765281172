SELECT id, city, lat, lng,
    CASE
        WHEN id IS NULL OR NOT regexp_full_match(trim(id), '[+-]?[0-9]+') THEN 'an unreadable id'
        WHEN city IS NULL OR city = '' THEN 'a missing name'
        WHEN north IS NULL OR east IS NULL THEN 'an unreadable coordinate'
        WHEN abs(north) > 90 OR abs(east) > 180 THEN 'a coordinate out of range'
    END AS problem
FROM (
    SELECT *,
        try_cast(replace(trim(lat), ',', '.') AS DOUBLE) AS north,
        try_cast(replace(trim(lng), ',', '.') AS DOUBLE) AS east
    FROM geo_cities
)
WHERE problem IS NOT NULL
