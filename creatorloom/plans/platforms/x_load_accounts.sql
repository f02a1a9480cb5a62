-- uses: x_incoming_rows
SELECT created_at, username, id, bio, location, NULL::VARCHAR AS profile_image_url,
    followers::INT AS followers, is_verified, published_at, text, likes::INT AS likes,
    retweets::INT AS retweets, comments_count::INT AS comments_count
FROM x_incoming_rows
WHERE rule IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
