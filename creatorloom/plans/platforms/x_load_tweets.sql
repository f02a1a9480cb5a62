-- uses: x_incoming_rows
SELECT tweet_id, id AS user_id, published_at, text, likes::INT AS likes,
    retweets::INT AS retweets, comments_count::INT AS comments_count
FROM x_incoming_rows
WHERE rule IS NULL AND tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
