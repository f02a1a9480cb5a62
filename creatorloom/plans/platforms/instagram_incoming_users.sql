-- The profiles offered to the user table, each with the rule that it breaks.
-- uses: instagram_profile_rows, instagram_recent_posts, instagram_business_accounts, roster_handles
SELECT *,
    CASE WHEN user_id IS NULL OR username IS NULL THEN 'null_key'
        WHEN length(username) > 100 OR length(name) > 100 THEN 'too_long'
        WHEN TRY_CAST(media_count AS INT) IS NULL THEN 'out_of_range' END AS rule
FROM instagram_profile_rows
WHERE handle IN (SELECT handle FROM roster_handles WHERE platform = 'instagram')
    AND seq IN (SELECT seq FROM instagram_recent_posts)
    AND EXISTS (FROM instagram_business_accounts WHERE link_state = 'linked')
