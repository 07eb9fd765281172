-- Every contact edge, in both directions.
-- uses: contact_edges
SELECT user_left AS user_id, user_right AS other_id FROM contact_edges
UNION ALL
SELECT user_right, user_left FROM contact_edges
