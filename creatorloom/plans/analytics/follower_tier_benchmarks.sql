-- uses: dated_posts
SELECT coalesce(own_tier, 'all') AS tier, coalesce(own_month, 'all') AS post_month,
    count(*) AS posts,
    count(DISTINCT user_id) AS creators,
    sum(post_interactions)::BIGINT AS interactions,
    median(post_interactions / follower_count) AS median_rate
FROM (
    SELECT *, strftime(posted_at, '%Y-%m') AS own_month,
        CASE WHEN follower_count >= 500000 THEN '500k_plus'
            WHEN follower_count >= 50000 THEN '50k_500k'
            ELSE 'under_50k' END AS own_tier
    FROM ig_stored_users JOIN dated_posts USING (user_id)
    WHERE follower_count > 0
)
GROUP BY CUBE (own_tier, own_month)
HAVING count(*) > 0
