-- uses: zone_mart
SELECT week, zone_id, week_message,
    0::BIGINT AS week_reaction, 0::BIGINT AS week_subscription, 0::BIGINT AS week_user
FROM zone_mart
WHERE week_message > 0
