-- uses: flatten_events, contact_arcs
WITH RECURSIVE
arcs AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS recipients
    FROM (SELECT DISTINCT user_id, peer_id FROM flatten_events WHERE user_id <> peer_id)
),
users AS (SELECT user_id, count(*) OVER () AS n FROM contact_arcs GROUP BY user_id),
scores(step, user_id, n, score) AS (
    SELECT 0, user_id, n, 1 / n FROM users
    UNION ALL
    SELECT step + 1, user_id, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(unaddressed, 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT peer_id AS user_id, sum(score / recipients) AS received
        FROM scores JOIN arcs USING (user_id)
        GROUP BY peer_id
    ) USING (user_id)
    CROSS JOIN (SELECT sum(score) AS unaddressed FROM scores ANTI JOIN arcs USING (user_id))
    WHERE step < 10
)
SELECT user_id, score, (SELECT count(*) FROM arcs WHERE peer_id = scores.user_id) AS senders
FROM scores
WHERE step = 10
