-- uses: geocode_messages, user_mart
SELECT date_trunc('week', date)::TIMESTAMP AS week, city AS zone_id,
    count(DISTINCT user_id) AS active_users,
    count(*) FILTER (step = 1) AS new_users,
    count(DISTINCT user_id) FILTER (home_city <> city) AS visitors
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY datetime NULLS LAST, msg_id NULLS LAST, lat, lon, date
    ) AS step
    FROM geocode_messages
)
JOIN user_mart USING (user_id)
GROUP BY ALL
