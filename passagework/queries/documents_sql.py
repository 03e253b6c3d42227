"""DuckDB SQL for the results of ``queries.documents``."""

from passagework.queries.shared_sql import split_into_chunks, trim_whitespace

_ITEMS = f"""(
    SELECT DISTINCT path, item_index, title, label, {trim_whitespace("coalesce(text, '')")} AS text
    FROM text_items
)"""

PARSED_INPUT_PATHS = """
    WITH requests AS (
        SELECT DISTINCT run_id, input_path, string_split(input_path, '/') AS parts,
               coalesce(input_path ^@ 's3://' OR input_path ^@ 's3a://', false) AS is_remote
        FROM ingest_requests
    )
    SELECT run_id, is_remote,
           if(is_remote, parts[3], NULL) AS bucket,
           if(is_remote, coalesce(array_to_string(parts[4:], '/'), ''), NULL) AS object_key,
           parts[-1] AS base_name,
           if(input_path ^@ 's3://', 's3a' || input_path[3:], input_path) AS cluster_path
    FROM requests
"""

VISIBLE_DOCUMENTS = r"""
    SELECT path, string_split(path, '/')[-1] AS source,
           octet_length(content) AS size_bytes, sha256(content) AS sha256
    FROM source_files
    WHERE octet_length(content) > 0
      AND regexp_matches(path, '(?i)\.(pdf|txt)$') AND NOT regexp_matches(path, '/[_.]')
"""

BODY_TEXT = f"""
    SELECT path, item_index, title, text FROM {_ITEMS} WHERE label = 'text' AND text <> ''
"""

CHUNKS = f"SELECT * FROM {split_into_chunks(f'({BODY_TEXT})')}"

NUMBERED_CHUNKS = f"""
    SELECT path, source || '_chunk_' || chunk_index AS id, chunk, source, chunk_index, title,
           length(chunk)::INT AS chunk_size
    FROM (
        SELECT *, string_split(path, '/')[-1] AS source,
               (row_number() OVER (PARTITION BY path ORDER BY item_index, position) - 1)::INT
                   AS chunk_index
        FROM ({CHUNKS}) JOIN ({BODY_TEXT}) USING (path, item_index)
    )
"""

DOCUMENTS_WITHOUT_BODY = f"""
    SELECT path, count(*) AS items,
           count(*) FILTER (label = 'text') AS blank_body_items,
           count(*) FILTER (label IS NULL) AS unlabelled_items
    FROM {_ITEMS} ANTI JOIN ({BODY_TEXT}) USING (path)
    GROUP BY path
"""

NAME_COLLISIONS = """
    SELECT path, string_split(path, '/')[-1] AS source, count(*) OVER (PARTITION BY source) AS paths
    FROM (SELECT path FROM source_files UNION SELECT path FROM text_items)
    QUALIFY paths > 1
"""

TEXT_BY_LABEL = f"""
    SELECT *, characters / nullif(sum(characters) OVER (), 0) AS share
    FROM (
        SELECT label, label IS NOT DISTINCT FROM 'text' AS searchable, count(*) AS items,
               count(*) FILTER (text = '') AS blank_items, count(DISTINCT path) AS documents,
               sum(length(text))::BIGINT AS characters
        FROM {_ITEMS} GROUP BY label
    )
"""

CHUNKS_BY_SETTING = " UNION ALL ".join(f"""
    SELECT {size} AS size, {overlap} AS overlap, count(*) AS chunks,
           coalesce(sum(length(chunk)), 0)::BIGINT AS characters,
           max(length(chunk))::INT AS longest, count(*) FILTER (position = 1) AS split_items
    FROM {split_into_chunks(f"({BODY_TEXT})", size, overlap)}
    """ for size, overlap in [(375, 50), (750, 100), (1500, 200)])
