-- The uploads offered to the video table, each with the rule that it breaks.
-- uses: youtube_load_channels
SELECT *, CASE WHEN length(video_id) > 100 THEN 'too_long' END AS rule
FROM youtube_recent_uploads
JOIN (
    SELECT uploads_playlist_id, min(channel_id) AS channel_id FROM youtube_load_channels GROUP BY 1
) USING (uploads_playlist_id)
