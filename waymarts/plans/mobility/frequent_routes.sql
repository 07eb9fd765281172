-- uses: city_stays
WITH visited AS (
    SELECT user_id, city, min(stay_no) AS first_stay, max(stay_no) AS last_stay
    FROM city_stays
    GROUP BY ALL
)
SELECT a.city AS first_city, b.city AS second_city, c.city AS third_city,
    count(DISTINCT b.user_id) AS users,
    count(DISTINCT b.user_id) / (SELECT count(DISTINCT user_id) FROM city_stays) AS support
FROM city_stays b
JOIN visited a ON a.user_id = b.user_id AND a.first_stay < b.stay_no AND a.city <> b.city
JOIN visited c ON c.user_id = b.user_id AND c.last_stay > b.stay_no AND c.city <> b.city
GROUP BY a.city, b.city, c.city
HAVING users >= 2 AND users / (SELECT count(DISTINCT user_id) FROM city_stays) >= 0.001
