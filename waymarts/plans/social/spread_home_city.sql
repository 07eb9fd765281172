-- uses: contact_arcs, user_mart
WITH RECURSIVE placed(user_id, city, step) USING KEY (user_id) AS (
    SELECT user_id, home_city, 0 FROM user_mart
    UNION ALL
    SELECT other_id, city, step + 1
    FROM placed JOIN contact_arcs USING (user_id)
    WHERE other_id NOT IN (SELECT user_id FROM recurring.placed)
    GROUP BY other_id, city, step
    QUALIFY row_number() OVER (PARTITION BY other_id ORDER BY count(*) DESC, city) = 1
)
SELECT user_id, coalesce(city, 'Unknown') AS home_city, step AS round_no
FROM (SELECT DISTINCT user_id FROM contact_arcs) LEFT JOIN placed USING (user_id)
WHERE step IS DISTINCT FROM 0
