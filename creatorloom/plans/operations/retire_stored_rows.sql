-- uses: roster_handles, instagram_profile_rows
WITH listed AS (
    SELECT handle FROM roster_handles WHERE platform = 'instagram'
), users AS (
    SELECT user_id,
        lower(regexp_replace(username, $padding, '', 'g')) IN (FROM listed) OR EXISTS (
            FROM instagram_profile_rows AS profile
            WHERE profile.user_id = stored.user_id AND handle IN (FROM listed)
        ) AS stays
    FROM ig_stored_users AS stored
), posts AS (
    SELECT *, coalesce(stays, false) AND (
        posted_at IS NULL OR epoch_us(posted_at)
            >= (SELECT max(epoch_us(posted_at)) FROM ig_stored_posts) - 180 * 86400000000
    ) AS is_kept
    FROM users FULL JOIN ig_stored_posts USING (user_id)
)
SELECT user_id,
    CASE stays WHEN true THEN 'kept' WHEN false THEN 'archived' ELSE 'absent' END AS user_state,
    count(post_id) FILTER (is_kept) AS posts_kept,
    count(post_id) FILTER (NOT is_kept) AS posts_archived,
    TRY_CAST(coalesce(sum(like_count) FILTER (is_kept), 0) AS BIGINT) AS likes_kept,
    TRY_CAST(coalesce(sum(like_count) FILTER (NOT is_kept), 0) AS BIGINT) AS likes_archived,
    min(posted_at) FILTER (is_kept) AT TIME ZONE 'UTC' AS oldest_kept_at
FROM posts
GROUP BY user_id, stays
