-- The posts offered to the post table, each with the rule that it breaks.
-- uses: instagram_load_users
SELECT *,
    CASE WHEN post_id IS NULL OR user_id IS NULL THEN 'null_key'
        WHEN user_id NOT IN (SELECT user_id FROM instagram_load_users) THEN 'no_parent' END AS rule
FROM instagram_recent_posts
WHERE handle IN (SELECT handle FROM roster_handles WHERE platform = 'instagram')
    AND EXISTS (FROM instagram_business_accounts WHERE link_state = 'linked')
