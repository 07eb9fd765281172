-- uses: track_steps
SELECT user_id, from_time, from_city, datetime AS to_time, city AS to_city, hop_km AS distance_km
FROM track_steps
WHERE hop_km > 100 AND hop_km > 1000 * (epoch(datetime) - epoch(from_time)) / 3600
