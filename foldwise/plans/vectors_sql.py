"""DuckDB SQL for exact k-NN classification of vectors by brute-force pairwise comparison."""

VECTOR_NEIGHBOUR_VOTES = """
WITH used AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector, (label >= 5)::BIGINT AS actual,
           ntile(5) OVER (PARTITION BY label >= 5 ORDER BY vec_id) - 1 AS fold
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
      AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
nearest AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, b.actual AS vote, row_number() OVER (
        PARTITION BY a.vec_id ORDER BY list_distance(a.vector, b.vector), b.vec_id) AS place
    FROM used AS a JOIN used AS b ON a.fold <> b.fold QUALIFY place <= 9
)
SELECT vec_id, fold, actual,
       coalesce(list(neighbour_id ORDER BY place) FILTER (place > 0), []) AS neighbour_ids,
       coalesce(avg(vote) > 0.5, false)::BIGINT AS predicted
FROM used LEFT JOIN nearest USING (vec_id) GROUP BY ALL"""
