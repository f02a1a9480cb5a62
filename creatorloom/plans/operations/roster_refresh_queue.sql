-- uses: roster_handles
WITH fetches AS (
    SELECT DISTINCT platform, seq, http_status, fetched_at AT TIME ZONE 'UTC' AS fetched,
        lower(regexp_replace(requested_handle, $padding, '', 'g')) AS handle
    FROM (
        SELECT 'instagram' AS platform, * FROM ig_responses
        UNION ALL BY NAME SELECT 'youtube' AS platform, * FROM yt_channel_responses
        UNION ALL BY NAME SELECT 'tiktok' AS platform, * FROM tt_profile_pages
        UNION ALL BY NAME SELECT 'x' AS platform, * FROM x_responses
    )
), histories AS (
    SELECT *,
        max(fetched) FILTER (http_status = 200) OVER (PARTITION BY platform, handle)
            AS last_answered_at
    FROM roster_handles LEFT JOIN fetches USING (platform, handle)
)
SELECT platform, handle,
    CASE WHEN count(seq) = 0 THEN 'never_fetched'
        WHEN last_answered_at IS NULL THEN 'never_answered'
        ELSE 'stale' END AS reason,
    last_answered_at,
    count(seq) FILTER (last_answered_at IS NULL OR fetched > last_answered_at) AS failures_since
FROM histories
WHERE last_answered_at IS NULL
    OR last_answered_at < (SELECT max(fetched) FROM fetches) - INTERVAL 7 DAYS
GROUP BY platform, handle, last_answered_at
