-- uses: contact_arcs
WITH RECURSIVE
voters AS (SELECT * FROM contact_arcs UNION SELECT user_id, user_id FROM contact_arcs),
ballots(step, user_id, label) AS (
    SELECT DISTINCT 0, user_id, user_id FROM contact_arcs
    UNION ALL
    SELECT step + 1, other_id, label
    FROM ballots JOIN voters USING (user_id)
    WHERE step < 5
    GROUP BY step, other_id, label
    QUALIFY row_number() OVER (PARTITION BY other_id ORDER BY count(*) DESC, label DESC) = 1
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM ballots
WHERE step = 5
