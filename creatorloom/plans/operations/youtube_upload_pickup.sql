WITH items AS (
    SELECT seq, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        generate_subscripts(listed, 1) AS pos, unnest(listed) AS item
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS listed
        FROM yt_playlist_responses
        WHERE http_status = 200
    )
), listings AS (
    SELECT *, item ->> '$.contentDetails.videoId' AS video_id,
        CASE WHEN regexp_full_match(item ->> '$.contentDetails.videoPublishedAt', $iso_time)
            THEN TRY_CAST(item ->> '$.contentDetails.videoPublishedAt' AS TIMESTAMPTZ)
                AT TIME ZONE 'UTC' END AS published_at
    FROM items
)
SELECT video_id,
    any_value(published_at ORDER BY fetched_at, seq, pos) AS video_published_at,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    (epoch_us(first_seen_at) - epoch_us(video_published_at)) / 3600e6 AS pickup_hours
FROM listings
WHERE video_id IS NOT NULL
GROUP BY video_id
