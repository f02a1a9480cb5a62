-- Every non-empty, normalised name in the roster.
SELECT id, platform, handle, youtube_confirmed
FROM (
    SELECT *, lower(regexp_replace(written, $padding, '', 'g')) AS name,
        CASE WHEN platform = 'x' THEN ltrim(name, '@') ELSE name END AS handle
    FROM (
        SELECT id, youtube_confirmed,
            unnest(['instagram', 'youtube', 'tiktok', 'x']) AS platform,
            unnest([instagram_username, youtube_username, tiktok_username, x_username]) AS written
        FROM handle_roster
    )
)
WHERE handle != ''
