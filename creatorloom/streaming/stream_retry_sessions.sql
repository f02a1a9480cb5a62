-- uses: instagram_response_status
WITH marked AS (
    SELECT *,
        fetched_at >= lag(fetched_at) OVER (PARTITION BY handle ORDER BY fetched_at, seq)
            + INTERVAL 30 MINUTES AS follows_pause
    FROM instagram_response_status
), numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY handle ORDER BY fetched_at, seq)
            AS session_no
    FROM marked
)
SELECT handle, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
    count(*) FILTER (status IN ('NETWORK_FAIL', 'RATE_LIMIT', 'API_ERROR')) AS failures,
    last(status ORDER BY fetched_at, seq) AS final_status
FROM numbered
GROUP BY handle, session_no
HAVING failures > 0
