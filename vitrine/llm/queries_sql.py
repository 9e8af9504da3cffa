"""DuckDB equivalents of the ``queries`` results that can be expressed in SQL."""

TOP_QUANTIZED_INNER_PRODUCTS = """
WITH weighted AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.weights, other.weights)::BIGINT AS score
    FROM weighted asked JOIN weighted other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

DOCUMENT_SIZES = "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"
