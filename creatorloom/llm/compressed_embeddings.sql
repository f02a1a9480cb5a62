-- Product quantisation of vectors of one length, comparing every part with every entry.
-- uses: finite_embeddings
WITH RECURSIVE components AS (
    SELECT
        vec_id,
        generate_subscripts(vector, 1) - 1 AS axis,
        (generate_subscripts(vector, 1) - 1) // (len(vector) // 16) AS part,
        floor(256 * unnest(vector))::BIGINT AS value
    FROM finite_embeddings
),
codebooks(step, entry, axis, centre) AS (
    SELECT 0, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, axis, value
    FROM components
    QUALIFY entry < 64
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
            FROM components JOIN codebooks USING (axis)
            WHERE step < 2
            GROUP BY ALL
        ),
        nearest AS (
            SELECT vec_id, part, arg_min(entry, (distance, entry)) AS entry
            FROM distances
            GROUP BY ALL
        ),
        means AS (
            SELECT entry, axis, floor(sum(value) / count(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id, part)
            GROUP BY ALL
        )
        SELECT step + 1, entry, axis, coalesce(mean, centre)
        FROM codebooks LEFT JOIN means USING (entry, axis)
        WHERE step < 2
    )
),
final_distances AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN codebooks USING (axis)
    WHERE step = 2
    GROUP BY ALL
),
choices AS (
    SELECT vec_id, part, arg_min(entry, (distance, entry)) AS entry, min(distance) AS distance
    FROM final_distances
    GROUP BY ALL
)
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, axis))
        FROM codebooks JOIN (SELECT DISTINCT axis, part FROM components) USING (axis)
        WHERE step = 2
    ) AS codebooks_sha256
FROM choices JOIN finite_embeddings USING (vec_id)
GROUP BY vec_id, label
