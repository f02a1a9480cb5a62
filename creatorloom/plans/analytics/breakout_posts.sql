-- uses: dated_posts
SELECT post_id, user_id, posted_at, like_count,
    (count(*) OVER history)::INT AS history_posts,
    median(like_count) OVER history AS baseline_likes,
    like_count / baseline_likes AS lift
FROM dated_posts
WHERE like_count IS NOT NULL
WINDOW history AS (
    PARTITION BY user_id ORDER BY posted_at, post_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY history_posts >= 3 AND baseline_likes > 0 AND like_count >= 5 * baseline_likes
