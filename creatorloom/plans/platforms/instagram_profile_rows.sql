-- uses: instagram_replies
SELECT seq, handle, fetched_at,
    account ->> 'id' AS user_id,
    account ->> 'username' AS username,
    regexp_replace(coalesce(account ->> 'name', ''), $emoji, '', 'g') AS name,
    'https://www.instagram.example/' || username || '/' AS profile_url,
    coalesce(CAST(account ->> 'followers_count' AS BIGINT), 0) AS follower_count,
    (account ->> 'biography')
        .replace('/', '')
        .regexp_replace($mention, ' ', 'g')
        .regexp_replace($emoji, '', 'g')
        .translate('|#&', '   ') AS bio,
    coalesce(CAST(account ->> 'media_count' AS BIGINT), 0) AS media_count,
    rtrim(account ->> 'profile_picture_url', '/') AS profile_picture_url
FROM instagram_replies
WHERE status = 'OK'
