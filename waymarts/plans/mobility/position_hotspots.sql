-- uses: current_city, user_distances
WITH RECURSIVE
neighbours AS (SELECT user_id, other_id FROM user_distances WHERE distance_km <= 0.5),
core AS (SELECT user_id FROM neighbours GROUP BY user_id HAVING count(*) >= 4),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM core
    UNION
    SELECT other_id, origin FROM reached JOIN core USING (user_id) JOIN neighbours USING (user_id)
)
SELECT user_id, user_id IN (SELECT user_id FROM core) AS is_core, min(origin) AS hotspot_id
FROM current_city LEFT JOIN reached USING (user_id)
GROUP BY user_id
