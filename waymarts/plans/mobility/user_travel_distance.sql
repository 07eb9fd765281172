-- uses: track_steps
SELECT user_id, count(*) AS messages, count(DISTINCT city) AS city_count,
    coalesce(sum(hop_km), 0) AS total_km, coalesce(max(hop_km), 0) AS longest_hop_km
FROM track_steps
GROUP BY user_id
