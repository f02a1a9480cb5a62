-- uses: instagram_replies
SELECT http_status, body_status, error_code,
    count(*) AS fetches,
    count(DISTINCT handle) AS handles,
    max(fetched_at) AS last_seen_at,
    CASE WHEN body_status = 'RATE_LIMIT' OR http_status = 429 THEN 'back_off'
        WHEN coalesce(http_status, 500) IN (500, 502, 503, 504)
            OR (http_status = 200 AND body_status = 'NETWORK_FAIL') THEN 'retry'
        ELSE 'give_up' END AS advice
FROM instagram_replies
WHERE status NOT IN ('OK', 'NOT_BUSINESS')
GROUP BY http_status, body_status, error_code
