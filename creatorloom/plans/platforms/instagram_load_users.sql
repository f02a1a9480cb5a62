-- uses: instagram_incoming_users
SELECT user_id, username, name, profile_url, follower_count, bio, media_count::INT AS media_count,
    profile_picture_url
FROM (FROM instagram_incoming_users WHERE rule IS NULL UNION ALL BY NAME FROM ig_stored_users)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC NULLS LAST, seq DESC) = 1
