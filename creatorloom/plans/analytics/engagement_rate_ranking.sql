-- uses: dated_posts
SELECT *, rank() OVER (ORDER BY engagement_rate DESC) AS engagement_rank
FROM (
    SELECT user_id, username, follower_count,
        count(*)::INT AS posts,
        sum(post_interactions)::BIGINT AS interactions,
        interactions / (posts * follower_count::DOUBLE) AS engagement_rate
    FROM ig_stored_users JOIN dated_posts USING (user_id)
    WHERE follower_count >= 50000 AND recency_rank <= 10
    GROUP BY user_id, username, follower_count
)
