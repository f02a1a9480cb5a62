-- The channels offered to the channel table, each with the rule that it breaks.
-- uses: youtube_channel_rows, youtube_recent_uploads, roster_handles
SELECT *,
    CASE WHEN greatest(length(channel_id), length(username), length(uploads_playlist_id)) > 100
        THEN 'too_long' END AS rule
FROM youtube_channel_rows
WHERE username IN (SELECT handle FROM roster_handles WHERE platform = 'youtube')
    AND uploads_playlist_id IN (SELECT uploads_playlist_id FROM youtube_recent_uploads)
