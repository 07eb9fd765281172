-- uses: flatten_events, whereabouts
SELECT e.event_type, e.user_id, e.datetime, e.date, w.lat, w.lon, w.city,
    w.datetime AS donor_datetime
FROM (
    SELECT * FROM flatten_events WHERE user_id IS NOT NULL AND datetime IS NOT NULL AND lat IS NULL
) e
ASOF LEFT JOIN whereabouts w ON w.user_id = e.user_id AND e.datetime >= w.datetime
