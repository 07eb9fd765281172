-- uses: geocode_messages
SELECT day AS date, city AS zone_id, count(*) AS users, count(*) FILTER (seen) AS seen_users
FROM (
    SELECT day, city, date = day AS seen
    FROM (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
        FROM geocode_messages
    )
    JOIN geocode_messages ON date <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, user_id
        ORDER BY date DESC, datetime DESC NULLS LAST, msg_id DESC NULLS FIRST, lat DESC, lon DESC
    ) = 1
)
GROUP BY ALL
