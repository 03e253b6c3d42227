"""DuckDB SQL for the results of ``queries.log``."""

from passagework.queries.shared_sql import (
    FLAT_LOG,
    WITHDRAWN_DOCUMENTS,
    newest,
    usable,
    format_utc,
    with_document,
)

_MARCH = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"

STORED_LOG = (
    f"SELECT * REPLACE (nullif(processed_dt, '') AS processed_dt) FROM {FLAT_LOG}"
)

NEWEST_RECORDS = f"""
    SELECT id, processed_at, processed_dt, chunk, source, chunk_index, title, chunk_size, embeddings
    FROM {newest()}
"""

RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT id, processed_at, '{rule}' AS rule FROM {FLAT_LOG} WHERE {condition}"
    for rule, condition in {
        "no_id": "id IS NULL",
        "no_text": "chunk IS NULL OR chunk = ''",
        "too_long": "length(chunk) > 750",
        "no_metadata": "(source || chunk_index || title || chunk_size) IS NULL",
        "no_time": "processed_at IS NULL OR processed_dt IS NULL",
        "bad_vector": f"NOT {usable('embeddings')}",
        "wrong_id": "id <> source || '_chunk_' || chunk_index",
        "wrong_size": "chunk_size <> length(chunk)",
        "wrong_day": f"processed_dt <> {format_utc('processed_at')}",
    }.items()
)

COMPACTED_LOG = f"""
    SELECT * FROM ({STORED_LOG}) WHERE processed_at >= {_MARCH}
    UNION
    SELECT * FROM {newest(log=f"({STORED_LOG})")}
"""

MOVES_BY_DAY = f"""
    WITH filing AS (
        SELECT processed_dt AS before, coalesce({format_utc("processed_at")}, processed_dt) AS after,
               (before IS DISTINCT FROM after)::INT AS moved
        FROM ({STORED_LOG})
    )
    SELECT processed_dt, sum(was)::BIGINT AS rows_before, sum(was * moved)::BIGINT AS moved_out,
           sum(now * moved)::BIGINT AS moved_in, sum(now)::BIGINT AS rows_after
    FROM (
        SELECT before AS processed_dt, moved, 1 AS was, 0 AS now FROM filing
        UNION ALL
        SELECT after, moved, 0, 1 FROM filing
    )
    GROUP BY processed_dt
"""

TEXT_VERSIONS = """
    WITH loads AS (
        SELECT id, processed_at, min(chunk) AS chunk FROM chunk_log
        WHERE id IS NOT NULL AND processed_at IS NOT NULL GROUP BY ALL
    ),
    marked AS (
        SELECT *, row_number() OVER w = 1 OR chunk IS DISTINCT FROM lag(chunk) OVER w AS opens
        FROM loads WINDOW w AS (PARTITION BY id ORDER BY processed_at)
    ),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY processed_at)::INT AS version
        FROM marked
    )
    SELECT id, version, chunk, min(processed_at) AS valid_from,
           lead(min(processed_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
           count(*) AS loads
    FROM numbered GROUP BY id, version, chunk
"""

CHANGES_SINCE_MARCH = f"""
    SELECT * FROM (
        SELECT b.id,
               CASE WHEN a.id IS NULL THEN 'added'
                    WHEN a.chunk IS DISTINCT FROM b.chunk THEN 'text'
                    WHEN a.embeddings IS DISTINCT FROM b.embeddings THEN 'vector'
                    WHEN (a.source, a.chunk_index, a.title, a.chunk_size) IS DISTINCT FROM
                         (b.source, b.chunk_index, b.title, b.chunk_size) THEN 'metadata'
               END AS change,
               a.chunk AS old_chunk, b.chunk AS new_chunk, b.processed_at
        FROM {newest("id IS NOT NULL")} AS b
        LEFT JOIN {newest(f"processed_at < {_MARCH}")} AS a ON a.id = b.id
    )
    WHERE change IS NOT NULL
"""

DAILY_LOADS = f"""
    SELECT *, sum(new_ids) OVER (ORDER BY processed_dt)::BIGINT AS total_ids
    FROM (
        SELECT processed_dt, count(*) AS records,
               coalesce(sum(length(chunk)), 0)::BIGINT AS characters,
               count(DISTINCT id) AS ids, count(DISTINCT source) AS sources,
               count(DISTINCT id) FILTER (processed_dt = first_day) AS new_ids
        FROM (SELECT *, min(processed_dt) OVER (PARTITION BY id) AS first_day FROM {FLAT_LOG})
        WHERE processed_dt IS NOT NULL GROUP BY processed_dt
    )
"""

ERASED_DOCUMENTS = f"""
    SELECT w.document AS source, withdrawn_at,
           count(l.document) - count(*) FILTER (processed_at > withdrawn_at) AS erased_rows,
           count(*) FILTER (processed_at > withdrawn_at) AS kept_rows,
           count(DISTINCT id) FILTER (processed_at > withdrawn_at) AS kept_ids
    FROM {WITHDRAWN_DOCUMENTS} w LEFT JOIN {with_document(FLAT_LOG)} l ON w.document = l.document
    GROUP BY ALL
"""

PUBLISHED_BY_DAY = f"""
    SELECT output, processed_dt, count(*) AS records,
           sum(coalesce(length(chunk), 0))::BIGINT AS characters
    FROM (
        SELECT 'log' AS output, processed_dt, chunk FROM ({STORED_LOG})
        UNION ALL SELECT 'snapshot', processed_dt, chunk FROM {newest(log=f"({STORED_LOG})")}
        UNION ALL SELECT 'answers', '2025-04-01', query FROM questions
    )
    GROUP BY ALL
"""
