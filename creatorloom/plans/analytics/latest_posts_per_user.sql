-- uses: dated_posts
SELECT post_id, user_id, recency_rank, posted_at, like_count, comments_count
FROM dated_posts
WHERE recency_rank <= 10
    AND posted_at >= (SELECT max(posted_at) FROM dated_posts) - INTERVAL 180 DAYS
