-- uses: geocode_events
SELECT city AS zone_id, isodow(local_time)::INT AS local_weekday,
    hour(local_time)::INT AS local_hour, count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM geocode_events
WHERE local_time IS NOT NULL
GROUP BY city, local_weekday, local_hour
