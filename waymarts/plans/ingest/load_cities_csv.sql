-- uses: usable_cities
SELECT c.*, z.timezone AS city_timezone
FROM usable_cities c
LEFT JOIN (
    SELECT * FROM city_timezones WHERE timezone IN (SELECT name FROM pg_timezone_names())
) z ON z.city = c.city
