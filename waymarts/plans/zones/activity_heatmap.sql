-- uses: clean_messages
SELECT cells_per_degree,
    floor(lat * cells_per_degree)::INT AS cell_lat, floor(lon * cells_per_degree)::INT AS cell_lon,
    count(*) AS messages, count(DISTINCT user_id) AS users
FROM clean_messages, (VALUES (1), (8), (64)) levels(cells_per_degree)
GROUP BY ALL
