-- uses: youtube_recent_uploads
SELECT uploads_playlist_id, seq,
    string_agg(video_id, ',' ORDER BY pos) AS video_ids,
    count(*)::INT AS videos
FROM youtube_recent_uploads
GROUP BY uploads_playlist_id, fetched_at, seq
QUALIFY row_number() OVER (PARTITION BY uploads_playlist_id ORDER BY fetched_at DESC, seq DESC) = 1
