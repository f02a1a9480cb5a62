-- uses: youtube_video_stats
WITH kept AS (
    SELECT video_id, epoch_us(fetched_at) AS micros, video_views AS views
    FROM youtube_video_stats
    WHERE video_views > 0
    QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY seq DESC, pos DESC) = 1
), steps AS (
    SELECT *, views - lag(views) OVER in_order AS gained,
        (micros - lag(micros) OVER in_order) / 86400e6 AS days
    FROM kept
    WINDOW in_order AS (PARTITION BY video_id ORDER BY micros)
)
SELECT video_id, count(*) AS observations,
    arg_min(views, micros) AS first_views,
    arg_max(views, micros) AS last_views,
    (last_views - first_views) / ((max(micros) - min(micros)) / 86400e6) AS views_per_day,
    max(gained / days) AS peak_views_per_day,
    count(*) FILTER (gained < 0) AS drops
FROM steps
GROUP BY video_id
HAVING count(*) >= 2
