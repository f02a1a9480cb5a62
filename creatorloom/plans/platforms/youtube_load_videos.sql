-- uses: youtube_incoming_videos, youtube_video_stats
WITH latest_stats AS (
    SELECT video_id, video_views, video_likes, video_comments
    FROM youtube_video_stats
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
)
SELECT video_id, channel_id, video_title, video_description, video_published_at, video_url,
    coalesce(video_views, 0) AS video_views,
    coalesce(video_likes, 0) AS video_likes,
    coalesce(video_comments, 0) AS video_comments,
    fetched_at AS created_at,
    fetched_at AS updated_at
FROM youtube_incoming_videos LEFT JOIN latest_stats USING (video_id)
WHERE rule IS NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
