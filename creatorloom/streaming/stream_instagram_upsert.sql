-- uses: instagram_load_users
SELECT * FROM instagram_load_users
