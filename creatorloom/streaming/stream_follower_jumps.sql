-- uses: follower_observations
SELECT *, lag(fetched_at) OVER in_order AS previous_at,
    lag(followers) OVER in_order AS previous_followers
FROM follower_observations
WINDOW in_order AS (PARTITION BY user_id ORDER BY fetched_at, seq)
QUALIFY abs(followers - previous_followers)::HUGEINT * 10 >= previous_followers
