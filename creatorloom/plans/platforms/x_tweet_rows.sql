WITH tweets AS (
    SELECT *, generate_subscripts(listed, 1)::INT AS pos, unnest(listed) AS tweet
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply,
            json_extract(reply, '$.tweets[*]') AS listed
        FROM x_responses
        WHERE http_status = 200
    )
)
SELECT seq, pos,
    lower(regexp_replace(requested_handle, $padding, '', 'g')) AS handle,
    fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    reply ->> 'id' AS id,
    regexp_replace(reply ->> 'username', $emoji, '', 'g') AS username,
    (reply ->> 'description').regexp_replace($emoji, '', 'g').translate('@#"/|', '     ') AS bio,
    reply ->> 'location' AS location,
    CASE WHEN regexp_full_match(reply ->> 'created_at', $iso_time)
        THEN TRY_CAST(reply ->> 'created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    coalesce(CAST(reply ->> '$.public_metrics.followers_count' AS BIGINT), 0) AS followers,
    coalesce(CAST(reply ->> 'verified' AS BOOLEAN), false) AS is_verified,
    tweet ->> 'id' AS tweet_id,
    (tweet ->> 'text').regexp_replace($emoji, '', 'g').translate('@#"/|', '     ') AS text,
    CASE WHEN regexp_full_match(tweet ->> 'created_at', $iso_time)
        THEN TRY_CAST(tweet ->> 'created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS published_at,
    CAST(tweet ->> '$.public_metrics.like_count' AS BIGINT) AS likes,
    CAST(tweet ->> '$.public_metrics.retweet_count' AS BIGINT) AS retweets,
    CAST(tweet ->> '$.public_metrics.reply_count' AS BIGINT) AS comments_count
FROM tweets
WHERE pos <= 5
