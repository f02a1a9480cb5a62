-- uses: instagram_recent_posts, roster_handles
WITH responses AS (
    SELECT fetched_at::DATE AS fetch_day,
        (SELECT count(*) FROM ig_responses AS landed WHERE landed.seq = reply.seq) AS deliveries,
        (SELECT count(*) FROM instagram_recent_posts AS post WHERE post.seq = reply.seq) AS recent,
        handle IN (SELECT handle FROM roster_handles WHERE platform = 'instagram') AS is_wanted,
        status = 'OK' AS is_ok,
        len(posts) AS listed
    FROM instagram_replies AS reply
)
SELECT fetch_day,
    sum(deliveries)::BIGINT AS landed_rows,
    count(*) AS fetches,
    count(*) FILTER (is_wanted) AS on_roster,
    count(*) FILTER (is_wanted AND is_ok) AS usable,
    count(*) FILTER (is_wanted AND is_ok AND recent > 0) AS with_recent_posts,
    coalesce(sum(listed) FILTER (is_wanted AND is_ok), 0)::BIGINT AS posts_listed,
    coalesce(sum(least(listed, 10)) FILTER (is_wanted AND is_ok), 0)::BIGINT AS posts_in_limit,
    coalesce(sum(recent) FILTER (is_wanted AND is_ok), 0)::BIGINT AS posts_recent
FROM responses
GROUP BY fetch_day
