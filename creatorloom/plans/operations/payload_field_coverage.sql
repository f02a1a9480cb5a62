WITH bodies AS (
    SELECT DISTINCT source, seq, fetched_at AT TIME ZONE 'UTC' AS fetched,
        CASE WHEN json_valid(body) THEN body END AS reply
    FROM (
        SELECT 'ig_responses' AS source, * FROM ig_responses
        UNION ALL BY NAME SELECT 'yt_channel_responses' AS source, * FROM yt_channel_responses
        UNION ALL BY NAME SELECT 'yt_playlist_responses' AS source, * FROM yt_playlist_responses
        UNION ALL BY NAME SELECT 'yt_stats_responses' AS source, * FROM yt_stats_responses
        UNION ALL BY NAME SELECT 'x_responses' AS source, * FROM x_responses
    )
    WHERE http_status = 200
), readable AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS considered
    FROM bodies
    WHERE json_type(reply) = 'OBJECT'
), leaves AS (
    SELECT DISTINCT source, seq, fetched, considered,
        regexp_replace(replace(substr(node.fullkey, 3), '"', ''), '\[\d+\]', '[]', 'g') AS path
    FROM readable, json_tree(reply) AS node
    WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT source, path, count(*) AS responses, count(*) / considered AS share,
    min(fetched) AS first_seen_at, max(fetched) AS last_seen_at
FROM leaves
GROUP BY source, path, considered
