-- uses: follower_observations
WITH days AS (
    SELECT user_id,
        unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE
            AS series_day
    FROM follower_observations
    GROUP BY user_id
), series AS (
    SELECT user_id, series_day,
        last(followers ORDER BY fetched_at, seq) AS followers,
        max(fetched_at)::DATE = series_day AS observed
    FROM days JOIN follower_observations USING (user_id)
    WHERE fetched_at::DATE <= series_day
    GROUP BY user_id, series_day
)
SELECT *,
    followers - lag(followers, 1) OVER in_order AS change_1d,
    followers - lag(followers, 7) OVER in_order AS change_7d
FROM series
WINDOW in_order AS (PARTITION BY user_id ORDER BY series_day)
