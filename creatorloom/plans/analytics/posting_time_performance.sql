-- uses: dated_posts
WITH lifts AS (
    SELECT user_id, isodow(posted_at)::INT AS day_of_week, hour(posted_at)::INT AS hour_of_day,
        like_count / avg(like_count) OVER (PARTITION BY user_id) AS lift
    FROM dated_posts
    WHERE like_count IS NOT NULL
    QUALIFY avg(like_count) OVER (PARTITION BY user_id) > 0
)
SELECT day_of_week, hour_of_day, sum(own_posts)::BIGINT AS posts, count(*) AS creators,
    avg(own_lift) AS mean_lift
FROM (
    SELECT user_id, day_of_week, hour_of_day, count(*) AS own_posts, avg(lift) AS own_lift
    FROM lifts GROUP BY ALL
)
GROUP BY ALL
