-- uses: follower_observations, instagram_recent_posts
WITH latest_posts AS (
    SELECT post_id, user_id, posted_at, like_count
    FROM instagram_recent_posts
    WHERE post_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
)
SELECT post_id, user_id, posted_at, like_count,
    CASE WHEN fetched_at <= posted_at THEN 'before'
        WHEN fetched_at > posted_at THEN 'after'
        ELSE 'none' END AS basis,
    followers, fetched_at AS observed_at, like_count / followers AS like_rate
FROM latest_posts LEFT JOIN follower_observations USING (user_id)
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY CASE WHEN fetched_at <= posted_at THEN (fetched_at, seq) END DESC NULLS LAST,
        fetched_at, seq) = 1
