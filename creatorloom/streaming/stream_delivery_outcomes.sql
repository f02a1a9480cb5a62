-- uses: instagram_incoming_users
SELECT
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'unanswered'
        WHEN seq NOT IN (SELECT seq FROM instagram_recent_posts) THEN 'unusable'
        WHEN NOT EXISTS (FROM instagram_business_accounts WHERE link_state = 'linked')
            THEN 'waiting'
        WHEN seq NOT IN (SELECT seq FROM instagram_incoming_users) THEN 'off_roster'
        WHEN seq IN (SELECT seq FROM instagram_incoming_users WHERE rule IS NULL) THEN 'loaded'
        ELSE 'quarantined' END AS outcome,
    count(*) AS deliveries
FROM ig_responses
GROUP BY outcome
