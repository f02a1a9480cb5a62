-- Every positive follower count fetched for an identified Instagram account.
-- uses: instagram_profile_rows
SELECT seq, user_id, fetched_at, follower_count AS followers
FROM instagram_profile_rows
WHERE user_id IS NOT NULL AND follower_count > 0
