-- uses: instagram_incoming_posts
WITH user_weeks AS (
    SELECT user_id AS id, date_trunc('week', fetched_at)::DATE AS week
    FROM instagram_incoming_users WHERE rule IS NULL
    UNION SELECT user_id, DATE '0001-01-01' FROM ig_stored_users
), post_weeks AS (
    SELECT post_id AS id, date_trunc('week', fetched_at)::DATE AS week
    FROM instagram_incoming_posts AS post
    WHERE rule IS NULL
        AND EXISTS (FROM user_weeks AS u WHERE u.id = post.user_id AND u.week <= post.fetched_at)
    UNION SELECT post_id, DATE '0001-01-01' FROM ig_stored_posts
), writes AS (
    SELECT *, week = min(week) OVER (PARTITION BY is_user, id) AS is_insert
    FROM (SELECT true AS is_user, * FROM user_weeks UNION ALL SELECT false, * FROM post_weeks)
)
SELECT week_start,
    count(*) FILTER (is_user AND is_insert AND week = week_start) AS users_inserted,
    count(*) FILTER (is_user AND NOT is_insert AND week = week_start) AS users_updated,
    count(*) FILTER (NOT is_user AND is_insert AND week = week_start) AS posts_inserted,
    count(*) FILTER (NOT is_user AND NOT is_insert AND week = week_start) AS posts_updated,
    count(*) FILTER (is_user AND is_insert) AS user_rows,
    count(*) FILTER (NOT is_user AND is_insert) AS post_rows
FROM (SELECT DISTINCT date_trunc('week', fetched_at)::DATE AS week_start FROM instagram_replies)
LEFT JOIN writes ON week <= week_start
GROUP BY week_start
