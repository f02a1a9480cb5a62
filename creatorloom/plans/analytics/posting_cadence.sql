-- uses: dated_posts
WITH gaps AS (
    SELECT user_id,
        (epoch_us(posted_at) - epoch_us(lag(posted_at) OVER in_order)) / 3600e6 AS hours
    FROM dated_posts
    WINDOW in_order AS (PARTITION BY user_id ORDER BY posted_at)
), streaks AS (
    SELECT user_id, count(*) AS weeks
    FROM (
        SELECT user_id,
            week - 7 * row_number() OVER (PARTITION BY user_id ORDER BY week)::INT AS streak
        FROM (SELECT DISTINCT user_id, date_trunc('week', posted_at)::DATE AS week FROM dated_posts)
    )
    GROUP BY user_id, streak
)
FROM (
    SELECT user_id, count(*) AS posts, median(hours) AS median_gap_hours,
        max(hours) AS max_gap_hours
    FROM gaps GROUP BY user_id
)
JOIN (
    SELECT user_id, sum(weeks)::INT AS active_weeks, max(weeks)::INT AS longest_streak_weeks
    FROM streaks GROUP BY user_id
) USING (user_id)
