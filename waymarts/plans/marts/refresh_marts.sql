-- uses: user_mart, zone_mart, friend_mart
SELECT 'user_mart' AS mart, count(*) AS row_count, count(DISTINCT act_city) AS zone_count,
    coalesce(sum(travel_count), 0)::BIGINT AS control_total
FROM user_mart
UNION ALL
SELECT 'zone_mart', count(*), count(DISTINCT zone_id),
    coalesce(sum(week_message + week_reaction + week_subscription + week_user), 0)::BIGINT
FROM zone_mart
UNION ALL
SELECT 'friend_mart', count(*), count(DISTINCT zone_id), (
    SELECT count(*)
    FROM (SELECT user_left FROM friend_mart UNION SELECT user_right FROM friend_mart)
)
FROM friend_mart
