-- uses: instagram_profile_rows, instagram_recent_posts
WITH latest AS (
    FROM instagram_profile_rows
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, seq DESC) = 1
), listings AS (
    SELECT seq, count(*) AS listed, max(posted_at) AS newest_post_at
    FROM instagram_listed_posts
    GROUP BY seq
)
SELECT user_id, username, follower_count, fetched_at,
    coalesce(listed, 0)::INT AS posts_listed,
    newest_post_at,
    user_id IN (SELECT user_id FROM ig_stored_users) AS is_stored
FROM latest LEFT JOIN listings USING (seq)
WHERE seq NOT IN (SELECT seq FROM instagram_recent_posts)
