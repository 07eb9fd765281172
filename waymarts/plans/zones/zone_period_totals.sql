-- uses: geocode_events
SELECT grain, date_trunc(grain, date)::DATE AS period_start, city AS zone_id,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    count(*) FILTER (event_type = 'registration') AS registrations
FROM geocode_events, (VALUES ('day'), ('week'), ('month')) grains(grain)
GROUP BY GROUPING SETS ((grain, period_start, zone_id), (grain, period_start))
