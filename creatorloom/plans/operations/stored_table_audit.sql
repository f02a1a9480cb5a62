SELECT 'orphan_posts' AS finding, user_id, NULL::VARCHAR AS username, count(*) AS affected_rows
FROM ig_stored_posts ANTI JOIN ig_stored_users USING (user_id)
GROUP BY user_id
UNION ALL
SELECT 'no_posts', user_id, username, 1
FROM ig_stored_users ANTI JOIN ig_stored_posts USING (user_id)
UNION ALL
SELECT 'shared_username', user_id, username,
    count(*) OVER (PARTITION BY lower(regexp_replace(username, $padding, '', 'g'))) AS holders
FROM ig_stored_users
QUALIFY holders > 1
