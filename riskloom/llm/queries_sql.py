"""DuckDB reference SQL for selected corpus queries. Expects the tables to be registered as views."""

# The columns of ``language_model_scores`` that depend only on word frequencies.
WORD_FREQUENCY_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM (SELECT *, crc32(CAST(doc_id AS VARCHAR)) % 7 = 2 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT CAST(sum(n) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# The exact nearest-neighbor search that ``nearest_vectors`` approximates.
EXACT_NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector) AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id % 20 = 0 AND other.vec_id <> query.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
