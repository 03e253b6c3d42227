"""DuckDB SQL for the results of ``queries.embeddings``."""

from passagework.queries.documents_sql import NUMBERED_CHUNKS
from passagework.queries.shared_sql import (
    FLAT_INDEX,
    with_embedding,
    question_entry_pairs,
    top,
)

_CHUNKS = with_embedding(f"(SELECT *, chunk AS text FROM ({NUMBERED_CHUNKS}))")
_INDEXED_TEXTS = f"(SELECT *, chunk AS text FROM {FLAT_INDEX} WHERE chunk IS NOT NULL)"

QUESTION_VECTORS = f"""
    SELECT query_id, vector AS embedding
    FROM {with_embedding("(SELECT query_id, query AS text FROM questions)")}
"""

ITEM_RECORDS = f"""
    SELECT path, id, chunk, source, chunk_index, title, chunk_size,
           TIMESTAMPTZ '2025-04-01 06:00:00.123456+00' AS processed_at,
           '2025-04-01' AS processed_dt, vector AS embeddings
    FROM {_CHUNKS}
"""

NEW_OR_REUSED_VECTORS = f"""
    SELECT path, chunk_index, id, stored IS NOT NULL AS reused,
           coalesce(stored, vector) AS embeddings
    FROM {_CHUNKS}
    LEFT JOIN (SELECT chunk, arg_min(embeddings, id) AS stored FROM vector_index GROUP BY chunk)
        USING (chunk)
"""

REEMBEDDED_INDEX = f"""
    SELECT id, chunk, source, chunk_index, title, chunk_size, vector AS embeddings
    FROM {with_embedding(_INDEXED_TEXTS, "vector_v2", 96)}
"""

HIT_OVERLAP = f"""
    WITH before AS (
        SELECT query_id, list(id ORDER BY rank) AS ids
        FROM {top(question_entry_pairs(), "query_id")} GROUP BY query_id
    ),
    after AS (
        SELECT query_id, list(id ORDER BY rank) AS ids
        FROM {top(question_entry_pairs(f"({REEMBEDDED_INDEX})", "vector_v2", 96), "query_id")}
        GROUP BY query_id
    )
    SELECT query_id, coalesce(before.ids, []) AS old_ids, coalesce(after.ids, []) AS new_ids,
           len(list_intersect(old_ids, new_ids))::INT AS shared,
           coalesce(old_ids[1] = new_ids[1], false) AS same_top
    FROM questions LEFT JOIN before USING (query_id) LEFT JOIN after USING (query_id)
    WHERE query IS NOT NULL
"""
