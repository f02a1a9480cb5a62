WITH items AS (
    SELECT seq, uploads_playlist_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        generate_subscripts(listed, 1)::INT AS pos, unnest(listed) AS item
    FROM (
        SELECT DISTINCT *,
            json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS listed
        FROM yt_playlist_responses
        WHERE http_status = 200
    )
)
SELECT seq, pos, uploads_playlist_id, fetched_at,
    item ->> '$.contentDetails.videoId' AS video_id,
    (item ->> '$.snippet.title')
        .regexp_replace($padding, '', 'g').regexp_replace($spaces, ' ', 'g').substr(1, 65535)
        .regexp_replace($emoji, '', 'g').translate('#|@/&', '     ') AS video_title,
    (coalesce(item ->> '$.snippet.description', ''))
        .regexp_replace($padding, '', 'g').regexp_replace($spaces, ' ', 'g').substr(1, 65535)
        .regexp_replace($emoji, '', 'g').translate('#|@/&', '     ') AS video_description,
    CASE WHEN regexp_full_match(item ->> '$.contentDetails.videoPublishedAt', $zulu_time)
        THEN TRY_CAST(item ->> '$.contentDetails.videoPublishedAt' AS TIMESTAMPTZ)
            AT TIME ZONE 'UTC' END AS video_published_at,
    'https://www.youtube.example/watch?v=' || video_id AS video_url
FROM items
WHERE pos <= 10 AND video_id IS NOT NULL AND video_title IS NOT NULL
    AND video_published_at >= fetched_at - INTERVAL 180 DAYS
