-- uses: track_steps
SELECT user_id, stay_no, city, min(datetime) AS first_seen, max(datetime) AS last_seen,
    lead(min(datetime)) OVER (PARTITION BY user_id ORDER BY stay_no) AS valid_to,
    count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (from_city IS DISTINCT FROM city) OVER track AS stay_no
    FROM track_steps
    WINDOW track AS (PARTITION BY user_id ORDER BY step)
)
GROUP BY user_id, stay_no, city
