-- uses: instagram_load_posts
SELECT loaded.post_id, loaded.user_id,
    CASE WHEN stored.post_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
    CASE WHEN change_kind = 'update' THEN concat_ws(',',
        if(stored.comments_count IS DISTINCT FROM loaded.comments_count, 'comments_count', NULL),
        if(stored.like_count IS DISTINCT FROM loaded.like_count, 'like_count', NULL),
        if(stored.post_caption IS DISTINCT FROM loaded.post_caption, 'post_caption', NULL),
        if(stored.post_media_url IS DISTINCT FROM loaded.post_media_url, 'post_media_url', NULL),
        if(stored.post_permalink IS DISTINCT FROM loaded.post_permalink, 'post_permalink', NULL),
        if(epoch_us(stored.posted_at) IS DISTINCT FROM epoch_us(loaded.posted_at),
            'posted_at', NULL),
        if(stored.user_id != loaded.user_id, 'user_id', NULL)) END AS changed_columns,
    stored.like_count AS old_like_count,
    loaded.like_count AS new_like_count
FROM instagram_load_posts AS loaded
LEFT JOIN ig_stored_posts AS stored ON stored.post_id = loaded.post_id
WHERE changed_columns IS DISTINCT FROM ''
