WITH latest AS (
    SELECT page_id, fetched_at AT TIME ZONE 'UTC' AS checked_at,
        nullif(reply ->> '$.instagram_business_account.id', '') AS business_id
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS reply FROM ig_account_responses)
    WHERE http_status = 200 AND json_type(reply) = 'OBJECT' AND (reply ->> 'error') IS NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT page_id, business_id,
    CASE WHEN business_id IS NOT NULL THEN 'linked'
        WHEN checked_at IS NOT NULL THEN 'unlinked'
        ELSE 'unanswered' END AS link_state,
    checked_at
FROM (SELECT DISTINCT page_id FROM ig_account_responses) LEFT JOIN latest USING (page_id)
