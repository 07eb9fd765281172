-- uses: user_mart of extended_log
SELECT * FROM user_mart_of_extended_log
