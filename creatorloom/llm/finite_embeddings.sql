-- The rows whose vector is there, and has no null, infinite or undefined component.
SELECT vec_id, label, embedding::DOUBLE[] AS vector
FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
