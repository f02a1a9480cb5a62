-- uses: roster_names
WITH RECURSIVE linking AS (
    FROM roster_names WHERE platform != 'youtube' OR youtube_confirmed IS DISTINCT FROM false
), reachable(id, other_id) AS (
    SELECT id, id FROM handle_roster
    UNION
    SELECT reachable.id, sharing.id
    FROM reachable
    JOIN linking AS own ON own.id = reachable.other_id
    JOIN linking AS sharing USING (platform, handle)
)
SELECT id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY id
