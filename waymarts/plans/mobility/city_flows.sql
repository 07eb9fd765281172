-- uses: track_steps
SELECT date_trunc('week', date)::TIMESTAMP AS week, from_city, city AS to_city,
    count(*) AS moves, count(DISTINCT user_id) AS travellers
FROM track_steps
WHERE from_city <> city
GROUP BY ALL
