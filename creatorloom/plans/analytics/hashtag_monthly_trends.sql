-- uses: hashtag_uses
WITH months AS (
    SELECT month_start, hashtag, count(DISTINCT user_id) AS creators, count(*) AS posts
    FROM hashtag_uses
    WHERE month_start IS NOT NULL
    GROUP BY ALL
)
SELECT this.month_start, this.hashtag,
    row_number() OVER (
        PARTITION BY this.month_start ORDER BY this.creators DESC, this.posts DESC, this.hashtag
    )::INT AS trend_rank,
    this.creators, this.posts, coalesce(earlier.creators, 0) AS previous_creators
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.hashtag = this.hashtag AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
QUALIFY trend_rank <= 20
