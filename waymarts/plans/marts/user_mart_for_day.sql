-- uses: user_mart of single_day_log
SELECT *, DATE '2022-05-01' AS date FROM user_mart_of_single_day_log
