-- uses: user_activity
SELECT * FROM user_activity
