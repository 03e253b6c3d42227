"""DuckDB SQL equivalents of ``queries.search``, using brute-force pairwise comparison."""

from passagework.queries.shared_sql import (
    FLAT_INDEX,
    split_into_chunks,
    distance,
    hashed,
    question_entry_pairs,
    trim_whitespace,
    top,
    usable,
)

_PAIRS = question_entry_pairs()


def _nearest_per_group(group_column: str) -> str:
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY query_id, {group_column}) AS copies
        FROM {_PAIRS} WHERE {group_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY query_id, {group_column} ORDER BY distance, id) = 1
    )"""


def _request_pairs(join_condition: str) -> str:
    return f"""(
        SELECT request_id, id, chunk AS text,
               {distance("query_embedding", "embeddings")} AS distance
        FROM (SELECT DISTINCT * FROM search_requests WHERE {usable("query_embedding")}) AS request
        JOIN {FLAT_INDEX} AS entry ON {join_condition}
    )"""


def _text_at_offset(offset: int) -> str:
    return f"""(
        SELECT chunk FROM {FLAT_INDEX} AS other
        WHERE other.source = hit.source AND other.chunk_index = hit.chunk_index::BIGINT + {offset}
        ORDER BY other.id LIMIT 1
    )"""


def _next_mmr_pick(selected_cte: str, rank: int) -> str:
    return f"""
        SELECT * FROM {selected_cte}
        UNION ALL
        SELECT query_id, {rank}, c.id, c.text, c.distance, c.embeddings
        FROM (SELECT * FROM candidates ANTI JOIN {selected_cte} USING (query_id, id)) AS c
        JOIN {selected_cte} AS p USING (query_id)
        GROUP BY query_id, c.id, c.text, c.distance, c.embeddings
        QUALIFY row_number() OVER (
            PARTITION BY query_id
            ORDER BY round(c.distance - min({distance("c.embeddings", "p.embeddings")}), 6), c.id
        ) = 1
    """


NEAREST_PASSAGES = (
    f"SELECT query_id, rank, id, text, distance FROM {top(_PAIRS, 'query_id')}"
)

NEAREST_BY_COSINE = f"""
    WITH pairs AS (
        SELECT query_id, id, text,
               round(list_cosine_distance(vector::DOUBLE[], embeddings::DOUBLE[]), 6) AS distance
        FROM {_PAIRS} WHERE NOT (vector <@ [0] OR embeddings <@ [0])
    )
    SELECT query_id, rank, id, text, distance FROM {top("pairs", "query_id")}
"""

PASSAGES_WITHIN_RADIUS = (
    f"SELECT query_id, id, source, distance FROM {_PAIRS} WHERE distance <= 0.4"
)

NEAREST_PER_DOCUMENT = f"""
    SELECT source, query_id, rank, id, distance FROM {top(_PAIRS, "query_id, source")}
    WHERE source IS NOT NULL
"""

NEAREST_DOCUMENTS = f"""
    SELECT query_id, rank, source, id, title, text, distance
    FROM {top(_nearest_per_group("source"), "query_id")}
"""

NEAREST_DISTINCT_TEXTS = f"""
    SELECT query_id, rank, id, distance, text, copies
    FROM {top(_nearest_per_group("text"), "query_id")}
"""

DIVERSE_PASSAGES = f"""
    WITH candidates AS (
        SELECT query_id, rank, id, text, distance, embeddings FROM {top(_PAIRS, "query_id", 20)}
    ),
    one AS (SELECT * FROM candidates WHERE rank = 1),
    two AS ({_next_mmr_pick("one", 2)}),
    three AS ({_next_mmr_pick("two", 3)})
    SELECT query_id, rank, id, text, distance FROM three
"""

PASSAGES_WITH_CONTEXT = f"""
    SELECT query_id, rank, id, source, chunk_index,
           {_text_at_offset(-1)} AS text_before, text, {_text_at_offset(1)} AS text_after
    FROM {top(_PAIRS, "query_id")} AS hit
"""

UNSCOPED_REQUEST_HITS = f"""
    SELECT request_id, rank, id, distance
    FROM {top(_request_pairs("request.source IS NULL"), "request_id")}
"""

SCOPED_REQUEST_HITS = f"""
    SELECT request_id, rank, id, text, distance
    FROM {top(_request_pairs("request.source = entry.source"), "request_id")}
"""

RECALL_AND_RECIPROCAL_RANK = f"""
    WITH hits AS ({SCOPED_REQUEST_HITS})
    SELECT request_id, count(*) AS relevant_ids, count(rank) AS found,
           count(rank) / count(*) AS recall, coalesce(1 / min(rank), 0) AS reciprocal_rank
    FROM (SELECT DISTINCT request_id, id FROM hit_labels WHERE relevant)
    LEFT JOIN hits USING (request_id, id)
    WHERE request_id IN (SELECT request_id FROM hits)
    GROUP BY request_id
"""

NEAREST_HASHED_CHUNKS = f"""
    WITH lines AS (
        SELECT path, item_index, {trim_whitespace("line")} AS text
        FROM (
            SELECT 'doc_' || doc_id || '.txt' AS path, unnest(string_split(text, chr(10))) AS line,
                   generate_subscripts(string_split(text, chr(10)), 1) AS item_index
            FROM documents
        )
    ),
    chunks AS (
        SELECT path || '_chunk_'
                   || row_number() OVER (PARTITION BY path ORDER BY item_index, position) - 1 AS id,
               chunk AS text
        FROM {split_into_chunks("lines")}
    ),
    pairs AS (
        SELECT item_id, id, chunk.text, {distance("question.vector", "chunk.vector")} AS distance
        FROM {hashed("benchmark")} AS question, {hashed("chunks")} AS chunk
        WHERE question.text IS NOT NULL
    )
    SELECT item_id, rank, id, text, distance FROM {top("pairs", "item_id")}
"""
