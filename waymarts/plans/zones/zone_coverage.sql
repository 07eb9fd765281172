-- uses: geocode_events
SELECT city AS zone_id, count(*) AS event_count, avg(distance_km) AS mean_km,
    list(distance_km ORDER BY distance_km)[(count(*) * 50 + 99) // 100] AS median_km,
    list(distance_km ORDER BY distance_km)[(count(*) * 95 + 99) // 100] AS p95_km,
    max(distance_km) AS max_km, count(*) FILTER (distance_km > 100) AS remote_events
FROM geocode_events
GROUP BY city
