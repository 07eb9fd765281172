-- uses: contact_arcs, contact_edges
SELECT user_id, contacts, coalesce(closed, 0) AS triangles,
    if(contacts > 1, triangles / (contacts * (contacts - 1) / 2), 0) AS clustering
FROM (SELECT user_id, count(*) AS contacts FROM contact_arcs GROUP BY user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS closed
    FROM contact_arcs a
    JOIN contact_arcs b USING (user_id)
    JOIN contact_edges ON user_left = a.other_id AND user_right = b.other_id
    GROUP BY user_id
) USING (user_id)
