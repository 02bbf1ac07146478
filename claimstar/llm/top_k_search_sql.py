"""Brute-force DuckDB reference query for the top-k search, scoring every query against every vector."""

COVER_TREE_SEARCH_SQL = """
WITH points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS point FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.point, other.point)]), 0)::BIGINT AS score
    FROM points AS query JOIN points AS other ON query.vec_id % 50 = 0 AND query.vec_id != other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
