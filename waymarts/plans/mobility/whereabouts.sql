-- The last track message of each user at each moment at which they have one.
-- uses: track_steps
SELECT user_id, datetime, lat, lon, city
FROM track_steps
QUALIFY step = max(step) OVER (PARTITION BY user_id, datetime)
