-- Plain k-means, comparing every vector with every centroid.
-- uses: finite_embeddings
WITH RECURSIVE components AS (
    SELECT
        vec_id,
        generate_subscripts(vector, 1) AS axis,
        floor(64 * unnest(vector))::BIGINT AS value
    FROM finite_embeddings
    WHERE len(vector) = 64
),
centroids(step, cluster, axis, centre) AS (
    SELECT 0, dense_rank() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, axis, value
    FROM components
    QUALIFY cluster < 16
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((value - centre) * (value - centre)) AS distance
            FROM components JOIN centroids USING (axis)
            WHERE step < 3
            GROUP BY ALL
        ),
        nearest AS (
            SELECT vec_id, arg_min(cluster, (distance, cluster)) AS cluster
            FROM distances
            GROUP BY ALL
        ),
        means AS (
            SELECT cluster, axis, floor(sum(value) / count(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id)
            GROUP BY ALL
        )
        SELECT step + 1, cluster, axis, coalesce(mean, centre)
        FROM centroids LEFT JOIN means USING (cluster, axis)
        WHERE step < 3
    )
),
members AS (
    SELECT vec_id, cluster, sum((value - centre) * (value - centre))::BIGINT AS distance
    FROM components JOIN centroids USING (axis)
    WHERE step = 3
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
digests AS (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids
    WHERE step = 3
    GROUP BY ALL
)
SELECT
    vec_id,
    cluster::INTEGER AS cluster,
    distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    centroid_sha256
FROM members JOIN digests USING (cluster)
