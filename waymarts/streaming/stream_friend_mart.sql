-- uses: friend_mart
SELECT * FROM friend_mart
