-- uses: event_log
SELECT
    date,
    count(*) AS row_count,
    count(*) - count(DISTINCT (event, event_type, lat, lon)) AS repeated_rows,
    count(*) FILTER (
        event_type IS NULL
        OR event_type NOT IN ('message', 'reaction', 'subscription', 'registration')
    ) AS unknown_type,
    count(*) FILTER (event IS NULL) AS no_payload,
    count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_position,
    count(*) FILTER (
        lat IS NOT NULL AND lon IS NOT NULL AND (abs(lat) > 90 OR abs(lon) > 180)
    ) AS invalid_position,
    count(*) FILTER (
        event_type = 'message' AND event.message_from IS NULL
        OR event_type = 'subscription' AND event.subscription_user IS NULL
    ) AS no_user,
    count(*) FILTER (event.datetime IS NULL) AS no_datetime,
    count(*) FILTER (event.datetime::DATE < date) AS late_rows,
    count(*) FILTER (event.datetime::DATE > date) AS future_rows
FROM event_log
GROUP BY date
