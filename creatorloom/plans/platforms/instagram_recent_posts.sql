-- uses: instagram_listed_posts
SELECT seq, pos, handle, fetched_at, user_id,
    post ->> 'id' AS post_id,
    (post ->> 'caption')
        .regexp_replace($mention, '', 'g')
        .regexp_replace($url, '', 'g')
        .regexp_replace($emoji, '', 'g') AS post_caption,
    coalesce(CAST(post ->> 'like_count' AS BIGINT), 0) AS like_count,
    coalesce(CAST(post ->> 'comments_count' AS BIGINT), 0) AS comments_count,
    posted_at,
    rtrim(post ->> 'media_url', '/') AS post_media_url,
    post ->> 'permalink' AS post_permalink
FROM instagram_listed_posts
WHERE pos <= 10 AND posted_at >= fetched_at - INTERVAL 180 DAYS
