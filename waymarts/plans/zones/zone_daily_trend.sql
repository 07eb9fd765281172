-- uses: geocode_events, usable_cities
WITH series AS (
    SELECT days.date, names.city AS zone_id, count(e.city) AS event_count
    FROM (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM geocode_events
    ) days
    CROSS JOIN (SELECT DISTINCT city FROM usable_cities) names
    LEFT JOIN geocode_events e ON e.date = days.date AND e.city = names.city
    GROUP BY ALL
)
SELECT today.*,
    (
        SELECT sum(event_count)::BIGINT
        FROM series
        WHERE zone_id = today.zone_id AND date BETWEEN today.date - 6 AND today.date
    ) AS count_7d,
    (today.event_count - earlier.event_count) / nullif(earlier.event_count, 0) AS weekly_change
FROM series today
LEFT JOIN series earlier ON earlier.zone_id = today.zone_id AND earlier.date = today.date - 7
