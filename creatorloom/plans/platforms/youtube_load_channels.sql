-- uses: youtube_incoming_channels
SELECT channel_id, username, channel_title, channel_description, subscriber_count,
    total_view_count, total_video_count, uploads_playlist_id, channel_created_at,
    'https://www.youtube.example/@' || username AS profile_url, thumbnail_url
FROM youtube_incoming_channels
WHERE rule IS NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, seq DESC) = 1
