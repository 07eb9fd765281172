-- uses: friend_mart of backtest_log, contact_edges
SELECT zone_id, count(*) AS recommended_pairs, count(contact.user_left) AS converted_pairs,
    converted_pairs / recommended_pairs AS conversion_rate
FROM friend_mart_of_backtest_log LEFT JOIN contact_edges contact USING (user_left, user_right)
GROUP BY zone_id
