-- uses: located_messages
SELECT *
FROM located_messages
QUALIFY msg_id IS NULL OR row_number() OVER (
    PARTITION BY user_id, msg_id ORDER BY datetime NULLS LAST, date, lat, lon
) = 1
