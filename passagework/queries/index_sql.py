"""DuckDB SQL for the results of ``queries.index``."""

from passagework.queries.shared_sql import (
    ENTRY_COLUMNS,
    FLAT_INDEX,
    FLAT_LOG,
    WITHDRAWN_DOCUMENTS,
    newest,
    usable,
    with_document,
)

INDEXABLE = f"id IS NOT NULL AND {usable('embeddings')}"

_CONTENT = "(chunk, source, chunk_index, title, chunk_size, embeddings) AS content"
_ENTRIES = f"(SELECT id, {_CONTENT} FROM {FLAT_INDEX})"
_RECORDS = (
    f"(SELECT id, processed_at, {_CONTENT}, {INDEXABLE} AS taken FROM {newest()})"
)


def upserted(records: str) -> str:
    """Build SQL for the index after upserting the indexable ``records``, flagged as ``upserted``."""
    return f"""(
        WITH batch AS (SELECT {ENTRY_COLUMNS} FROM {records} WHERE {INDEXABLE})
        SELECT *, true AS upserted FROM batch
        UNION ALL
        SELECT *, false FROM {FLAT_INDEX} ANTI JOIN batch USING (id)
    )"""


REFRESHED_INDEX = f"SELECT {ENTRY_COLUMNS} FROM {upserted(newest())}"

_INCREMENTAL_FILTER = "processed_dt >= '2025-03-15'"
INCREMENTALLY_REFRESHED_INDEX = f"SELECT * FROM {upserted(newest(_INCREMENTAL_FILTER))}"

INDEX_BEFORE_BACKFILL = f"""
    SELECT {ENTRY_COLUMNS} FROM {newest("processed_at < TIMESTAMPTZ '2025-02-17 00:00:00+00'")}
    WHERE {INDEXABLE}
"""

STALE_ENTRIES = f"""
    WITH last_run AS (
        SELECT source, chunk_index FROM {FLAT_LOG}
        WHERE source IS NOT NULL AND chunk_index IS NOT NULL
        QUALIFY processed_at >= max(processed_at) OVER (PARTITION BY source) - INTERVAL 60 SECOND
    )
    SELECT id, source, chunk_index, last_index
    FROM {FLAT_INDEX}
    JOIN (SELECT source, max(chunk_index) AS last_index FROM last_run GROUP BY source)
        USING (source)
    WHERE chunk_index > last_index
"""

RESTORED_INDEX = rf"""
    WITH lines AS (
        SELECT line_id, if(json_valid(line), line, 'null')::JSON AS value,
               value ->> 'id' AS id, value ->> 'chunk' AS chunk,
               value ->> '$.metadata.source' AS source, value ->> '$.metadata.title' AS title,
               try_cast(value ->> '$.metadata.chunk_index' AS INT) AS chunk_index,
               try_cast(value ->> '$.metadata.chunk_size' AS INT) AS chunk_size,
               value ->> 'processed_at' AS written_time,
               try_cast(written_time AS TIMESTAMPTZ) AS processed_at,
               try_cast(try_cast(value ->> '$.embeddings[*]' AS DOUBLE[]) AS FLOAT[]) AS embeddings
        FROM snapshot_lines
    )
    SELECT {ENTRY_COLUMNS} FROM lines
    WHERE json_type(value, '$.id') = 'VARCHAR' AND {usable("embeddings")}
      AND json_type(value, '$.embeddings[*]') <@ ['DOUBLE', 'BIGINT', 'UBIGINT']
      AND json_type(value, ['$.chunk', '$.metadata.source', '$.metadata.title'])
          <@ ['VARCHAR', 'NULL']
      AND json_type(value, ['$.metadata']) <@ ['OBJECT', 'NULL']
      AND coalesce(chunk_index::TEXT, 'null') = coalesce(value -> '$.metadata.chunk_index', 'null')
      AND coalesce(chunk_size::TEXT, 'null') = coalesce(value -> '$.metadata.chunk_size', 'null')
      AND (written_time IS NULL
           OR processed_at IS NOT NULL AND regexp_matches(written_time, 'T.*(Z|[+-][\d:]+)$'))
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY processed_at DESC NULLS LAST, line_id DESC
    ) = 1
"""

REFRESH_COUNTS = f"""
    SELECT *, entries_before + inserted AS entries_after
    FROM (
        SELECT (SELECT count(*) FROM vector_index) AS entries_before,
               count(*) FILTER (taken) AS upserted,
               count(*) FILTER (NOT taken) AS rejected,
               count(*) FILTER (taken AND e.id IS NULL) AS inserted,
               count(e.id) FILTER (taken AND r.content IS DISTINCT FROM e.content) AS changed,
               count(e.id) FILTER (taken AND r.content IS NOT DISTINCT FROM e.content) AS unchanged
        FROM {_RECORDS} AS r LEFT JOIN {_ENTRIES} AS e ON r.id = e.id
    )
"""

INDEX_LOG_MISMATCHES = f"""
    SELECT * FROM (
        SELECT coalesce(r.id, e.id) AS id,
               CASE WHEN r.id IS NULL THEN 'unlogged'
                    WHEN NOT taken THEN 'blocked'
                    WHEN e.id IS NULL THEN 'missing'
                    WHEN r.content IS DISTINCT FROM e.content THEN 'outdated'
               END AS state,
               processed_at
        FROM {_RECORDS} AS r FULL JOIN {_ENTRIES} AS e ON r.id = e.id
    )
    WHERE id IS NOT NULL AND state IS NOT NULL
"""

DOCUMENT_COVERAGE = f"""
    WITH files AS (
        SELECT string_split(path, '/')[-1] AS source, count(*) AS n
        FROM (SELECT path FROM source_files UNION SELECT path FROM text_items) GROUP BY source
    ),
    logged AS (SELECT source, count(*) AS n FROM {FLAT_LOG} GROUP BY source),
    indexed AS (SELECT source, count(*) AS n FROM {FLAT_INDEX} GROUP BY source)
    SELECT source, coalesce(files.n, 0) AS paths, coalesce(logged.n, 0) AS records,
           coalesce(indexed.n, 0) AS entries,
           CASE WHEN files.n IS NULL THEN 'no_file'
                WHEN indexed.n IS NOT NULL THEN 'searchable'
                WHEN logged.n IS NOT NULL THEN 'not_indexed'
                ELSE 'not_ingested'
           END AS state
    FROM files FULL JOIN logged USING (source) FULL JOIN indexed USING (source)
    WHERE source IS NOT NULL
"""

INDEXED_DOCUMENTS = f"""
    SELECT source, count(*) AS entries, coalesce(sum(length(chunk)), 0)::BIGINT AS characters,
           max(chunk_index) AS last_index,
           greatest(max(chunk_index)::BIGINT + 1, 0)
               - count(DISTINCT chunk_index) FILTER (chunk_index >= 0) AS missing_chunks,
           count(*) FILTER (
               sqrt(list_inner_product(embeddings::DOUBLE[], embeddings::DOUBLE[]))
                   NOT BETWEEN 0.99 AND 1.01
           ) AS odd_vectors
    FROM {FLAT_INDEX} GROUP BY source
"""

WITHDRAWN_ENTRIES = f"""
    SELECT id, document AS source, withdrawn_at
    FROM {with_document(FLAT_INDEX)} JOIN {WITHDRAWN_DOCUMENTS} w USING (document)
    WHERE NOT EXISTS (
        FROM {with_document(FLAT_LOG)} l
        WHERE l.document = w.document AND l.processed_at > w.withdrawn_at
    )
"""
