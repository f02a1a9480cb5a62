WITH items AS (
    SELECT seq, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        generate_subscripts(listed, 1)::INT AS pos, unnest(listed) AS item
    FROM (
        SELECT DISTINCT *,
            json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS listed
        FROM yt_stats_responses
        WHERE http_status = 200
    )
), counted AS (
    SELECT *,
        list_transform(
            json_extract_string(item,
                ['$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount']),
            lambda n: CASE WHEN n IS NULL THEN 0
                WHEN regexp_full_match(n, $integer) THEN TRY_CAST(n AS BIGINT) END) AS counts
    FROM items
)
SELECT seq, pos, fetched_at, item ->> 'id' AS video_id,
    counts[1] AS video_views, counts[2] AS video_likes, counts[3] AS video_comments
FROM counted
WHERE video_id IS NOT NULL AND json_type(item, '$.statistics') = 'OBJECT' AND list_count(counts) = 3
