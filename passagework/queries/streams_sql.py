"""DuckDB SQL that computes the expected final state of each query in ``queries.streams``."""

from passagework.queries.index_sql import INDEXABLE, upserted
from passagework.queries.shared_sql import ENTRY_COLUMNS, FLAT_LOG, newest, usable

STREAMED_INDEX_SQL = f"SELECT {ENTRY_COLUMNS} FROM {upserted(newest(INDEXABLE))}"

HOURLY_LOADS_SQL = f"""
    SELECT to_timestamp(floor(epoch_us(processed_at) / 3600e6) * 3600) AS hour_start,
           count(*) AS records, coalesce(sum(length(chunk)), 0)::BIGINT AS characters,
           count(*) FILTER (chunk_index = 0) AS first_chunks,
           count(*) FILTER (NOT {usable("embeddings")}) AS bad_vectors
    FROM {FLAT_LOG} WHERE processed_at IS NOT NULL GROUP BY hour_start
"""

INGEST_RUNS_SQL = f"""
    WITH moments AS (
        SELECT source, processed_at, count(*) AS records, max(chunk_index) AS last_index,
               epoch_us(processed_at)
                   - lag(epoch_us(processed_at)) OVER (PARTITION BY source ORDER BY processed_at)
                   > 60000000 AS opens
        FROM {FLAT_LOG} WHERE source IS NOT NULL AND processed_at IS NOT NULL
        GROUP BY source, processed_at
    )
    SELECT source, min(processed_at) AS started_at, max(processed_at) AS ended_at,
           sum(records)::BIGINT AS records, max(last_index) AS last_index
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source ORDER BY processed_at) AS run
        FROM moments
    )
    GROUP BY source, run
"""
