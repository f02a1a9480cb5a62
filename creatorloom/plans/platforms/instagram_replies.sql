-- Each Instagram response once, with its status and its body if that is readable.
SELECT
    seq,
    lower(regexp_replace(requested_handle, $padding, '', 'g')) AS handle,
    fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    CAST(reply ->> '$.error.code' AS BIGINT) AS error_code,
    CASE
        WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'NETWORK_FAIL'
        WHEN error_code IN (4, 17, 613)
            OR regexp_matches(lower(reply ->> '$.error.message'), 'rate limit|too many')
            THEN 'RATE_LIMIT'
        WHEN (reply ->> '$.error') IS NOT NULL THEN 'API_ERROR'
        WHEN (reply ->> '$.business_discovery') IS NULL THEN 'NOT_BUSINESS'
        ELSE 'OK'
    END AS body_status,
    http_status,
    CASE WHEN http_status = 200 THEN body_status ELSE 'NETWORK_FAIL' END AS status,
    json_extract(reply, '$.business_discovery') AS account,
    json_extract(reply, '$.business_discovery.media.data[*]') AS posts
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply FROM ig_responses)
