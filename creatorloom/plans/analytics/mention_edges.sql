-- uses: instagram_listed_posts, instagram_profile_rows
WITH latest_posts AS (
    SELECT post ->> 'id' AS post_id, lower(username) AS source, post ->> 'caption' AS caption
    FROM instagram_listed_posts
    WHERE post_id IS NOT NULL AND username IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
), counted AS (
    SELECT source, target, count(DISTINCT post_id) AS posts
    FROM (
        SELECT *,
            lower(rtrim(unnest(regexp_extract_all(caption, '@([A-Za-z0-9_.]+)', 1)), '.')) AS target
        FROM latest_posts
    )
    WHERE target NOT IN ('', source)
        AND target IN (SELECT lower(username) FROM instagram_profile_rows)
    GROUP BY ALL
)
SELECT *,
    EXISTS (FROM counted AS back WHERE back.source = edge.target AND back.target = edge.source)
        AS mutual
FROM counted AS edge
