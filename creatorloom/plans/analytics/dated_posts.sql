-- The stored posts that have a time, ranked from each account's newest.
SELECT * REPLACE (posted_at AT TIME ZONE 'UTC' AS posted_at),
    coalesce(like_count, 0) + coalesce(comments_count, 0) AS post_interactions,
    row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC, post_id DESC)::INT
        AS recency_rank
FROM ig_stored_posts
WHERE posted_at IS NOT NULL
