-- uses: instagram_profile_rows, instagram_recent_posts
SELECT seq, pos, profile.user_id, username, name, profile_url, follower_count, bio, media_count,
    profile_picture_url, post_id, post_caption, like_count, comments_count, posted_at,
    post_media_url, post_permalink
FROM instagram_profile_rows AS profile JOIN instagram_recent_posts USING (seq)
