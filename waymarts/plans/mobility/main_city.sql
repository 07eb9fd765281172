-- uses: track_steps, user_mart
SELECT user_id, city AS main_city, days_there, active_days, home_city
FROM (
    SELECT user_id, city, count(DISTINCT datetime::DATE) AS days_there
    FROM track_steps
    GROUP BY user_id, city
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY days_there DESC, count(*) DESC, city
    ) = 1
)
JOIN (
    SELECT user_id, count(DISTINCT datetime::DATE) AS active_days FROM track_steps GROUP BY user_id
) USING (user_id)
JOIN user_mart USING (user_id)
