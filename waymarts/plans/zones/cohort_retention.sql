-- uses: geocode_messages, user_mart
WITH members AS (
    SELECT user_id, home_city, date_trunc('week', min(date))::TIMESTAMP AS cohort_week,
        count(*) OVER (PARTITION BY home_city, cohort_week) AS cohort_size
    FROM geocode_messages JOIN user_mart USING (user_id)
    GROUP BY user_id, home_city
)
SELECT home_city, cohort_week, ((date - cohort_week::DATE) // 7)::INT AS weeks_since,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM geocode_messages JOIN members USING (user_id)
GROUP BY home_city, cohort_week, weeks_since, cohort_size
