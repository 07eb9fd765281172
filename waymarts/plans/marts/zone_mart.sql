-- uses: geocode_events
SELECT date_trunc('week', date)::TIMESTAMP AS week, city AS zone_id,
    count(*) FILTER (event_type = 'message') AS week_message,
    count(*) FILTER (event_type = 'reaction') AS week_reaction,
    count(*) FILTER (event_type = 'subscription') AS week_subscription,
    count(*) FILTER (event_type = 'registration') AS week_user
FROM geocode_events
GROUP BY ALL
