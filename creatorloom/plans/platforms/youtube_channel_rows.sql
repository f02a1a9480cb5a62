WITH first_items AS (
    SELECT DISTINCT seq, requested_handle, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[0]') AS item,
        list_transform(
            json_extract_string(json_extract(item, '$.statistics'),
                ['$.subscriberCount', '$.viewCount', '$.videoCount']),
            lambda n: CASE WHEN n IS NULL THEN 0
                WHEN regexp_full_match(n, $integer) THEN TRY_CAST(n AS BIGINT) END) AS counts
    FROM yt_channel_responses
    WHERE http_status = 200
)
SELECT seq,
    lower(regexp_replace(requested_handle, $padding, '', 'g')) AS username,
    fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    item ->> 'id' AS channel_id,
    (coalesce(item ->> '$.snippet.title', ''))
        .regexp_replace($padding, '', 'g').regexp_replace($spaces, ' ', 'g').substr(1, 65535)
        AS channel_title,
    (coalesce(item ->> '$.snippet.description', ''))
        .regexp_replace($padding, '', 'g').regexp_replace($spaces, ' ', 'g').substr(1, 65535)
        .regexp_replace($emoji, '', 'g').translate('#|@/', '    ') AS channel_description,
    counts[1] AS subscriber_count,
    counts[2] AS total_view_count,
    counts[3] AS total_video_count,
    item ->> '$.contentDetails.relatedPlaylists.uploads' AS uploads_playlist_id,
    CASE WHEN regexp_full_match(item ->> '$.snippet.publishedAt', $iso_time)
        THEN TRY_CAST(item ->> '$.snippet.publishedAt' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS channel_created_at,
    item ->> '$.snippet.thumbnails.high.url' AS thumbnail_url
FROM first_items
WHERE channel_id IS NOT NULL AND uploads_playlist_id IS NOT NULL AND thumbnail_url IS NOT NULL
    AND json_type(item, '$.statistics') = 'OBJECT' AND list_count(counts) = 3
