-- One row per stored post and distinct hashtag.
SELECT DISTINCT post_id, user_id,
    date_trunc('month', posted_at AT TIME ZONE 'UTC')::DATE AS month_start,
    lower(unnest(regexp_extract_all(post_caption, '#([\pL\pN_]+)', 1))) AS hashtag
FROM ig_stored_posts
