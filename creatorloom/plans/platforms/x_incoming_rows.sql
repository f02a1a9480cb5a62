-- The rows offered to both X tables, each with the rule of the account table that it breaks.
-- uses: x_tweet_rows, roster_handles
SELECT *,
    CASE WHEN id IS NULL THEN 'null_key'
        WHEN length(id) > 50 THEN 'too_long'
        WHEN likes IS NULL OR retweets IS NULL OR comments_count IS NULL THEN 'bad_count'
        WHEN list_count(TRY_CAST([followers, likes, retweets, comments_count] AS INT[])) < 4
            THEN 'out_of_range' END AS rule
FROM x_tweet_rows
WHERE handle IN (SELECT handle FROM roster_handles WHERE platform = 'x')
