-- Every entry of every usable Instagram response, whatever its place and age.
-- uses: instagram_replies
SELECT *,
    CASE WHEN regexp_full_match(post ->> 'timestamp', $iso_time)
        THEN TRY_CAST(post ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS posted_at
FROM (
    SELECT seq, handle, fetched_at,
        account ->> 'id' AS user_id,
        account ->> 'username' AS username,
        generate_subscripts(posts, 1)::INT AS pos,
        unnest(posts) AS post
    FROM instagram_replies
    WHERE status = 'OK'
)
