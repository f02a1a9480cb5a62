-- uses: youtube_recent_uploads, youtube_video_stats
SELECT upload.seq, upload.pos, upload.video_id, upload.fetched_at, stats.seq AS stats_seq,
    coalesce(video_views, 0) AS video_views,
    coalesce(video_likes, 0) AS video_likes,
    coalesce(video_comments, 0) AS video_comments
FROM youtube_recent_uploads AS upload
LEFT JOIN youtube_video_stats AS stats
    ON stats.video_id = upload.video_id
    AND stats.fetched_at BETWEEN upload.fetched_at AND upload.fetched_at + INTERVAL 10 MINUTES
QUALIFY row_number() OVER (
    PARTITION BY upload.seq, upload.pos ORDER BY stats.fetched_at, stats.seq, stats.pos DESC) = 1
