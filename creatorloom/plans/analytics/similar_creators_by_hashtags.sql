-- uses: hashtag_uses
WITH niche_sets AS (
    SELECT user_id, list(hashtag) AS tags
    FROM (
        FROM (SELECT DISTINCT user_id, hashtag FROM hashtag_uses)
        QUALIFY count(*) OVER (PARTITION BY hashtag) <= 100
    )
    GROUP BY user_id
), pairs AS (
    SELECT own.user_id, other.user_id AS similar_user_id,
        len(list_intersect(own.tags, other.tags)) AS shared_tags,
        shared_tags / (len(own.tags) + len(other.tags) - shared_tags) AS similarity
    FROM niche_sets AS own JOIN niche_sets AS other ON own.user_id != other.user_id
)
SELECT user_id, similar_user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, similar_user_id)::INT
        AS similarity_rank,
    shared_tags, similarity
FROM pairs
WHERE shared_tags >= 2
QUALIFY similarity_rank <= 5
