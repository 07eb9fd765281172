-- uses: user_mart
SELECT user_id, home_city FROM user_mart
