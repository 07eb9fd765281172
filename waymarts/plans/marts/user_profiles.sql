-- uses: user_mart
SELECT * EXCLUDE (travel_array) FROM user_mart
