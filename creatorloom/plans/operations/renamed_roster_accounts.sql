-- uses: instagram_profile_rows, roster_handles
WITH listed AS (SELECT handle FROM roster_handles WHERE platform = 'instagram')
SELECT handle, lower(regexp_replace(username, $padding, '', 'g')) AS new_handle, user_id,
    fetched_at, new_handle IN (FROM listed) AS new_handle_on_roster
FROM instagram_profile_rows
WHERE username IS NOT NULL AND handle IN (FROM listed)
QUALIFY row_number() OVER (PARTITION BY handle ORDER BY fetched_at DESC, seq DESC) = 1
    AND new_handle != handle
