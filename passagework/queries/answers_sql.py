"""DuckDB SQL for the results of ``queries.answers``."""

from passagework.queries.search_sql import NEAREST_PASSAGES

_VALID_LINES = r"""(
    SELECT * FROM (
        SELECT line_id, if(json_valid(line), line, 'null')::JSON AS value,
               value ->> 'query' AS query, value -> '$.results[*]' AS results,
               try_cast((value ->> 'processed_at') || 'Z' AS TIMESTAMPTZ) AS processed_at
        FROM answer_lines
    )
    WHERE json_type(value, ['$.query', '$.results']) = ['VARCHAR', 'ARRAY']
      AND processed_at IS NOT NULL
      AND regexp_full_match(
          value ->> 'processed_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
      )
      AND json_type(value, '$.results[*]') <@ ['OBJECT']
      AND json_type(value, '$.results[*].text') <@ ['VARCHAR', 'NULL']
      AND json_type(value, '$.results[*].similarity') <@ ['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL']
)"""

ANSWERS = f"""
    SELECT query_id, '2025-04-01T06:00:00.123456' AS processed_at, query,
           coalesce(results, []) AS results
    FROM questions LEFT JOIN (
        SELECT query_id,
               list(struct_pack(text, similarity := distance) ORDER BY rank) AS results
        FROM ({NEAREST_PASSAGES}) GROUP BY query_id
    ) USING (query_id)
"""

PAST_RESULTS = f"""
    SELECT line_id, rank::INT AS rank, processed_at, query, results[rank] ->> 'text' AS text,
           (results[rank] ->> 'similarity')::DOUBLE AS similarity
    FROM (
        SELECT *, unnest(generate_series(least(len(results), 1), len(results))) AS rank
        FROM {_VALID_LINES}
    )
"""

CHANGED_ANSWERS = f"""
    WITH answers AS (
        SELECT line_id, query, processed_at,
               list_transform(results, lambda result: result ->> 'text') AS texts
        FROM {_VALID_LINES}
        QUALIFY row_number() OVER (PARTITION BY query, processed_at ORDER BY line_id) = 1
    ),
    paired AS (
        SELECT *, lag(processed_at) OVER w AS previous_at, lag(texts) OVER w AS earlier
        FROM answers WINDOW w AS (PARTITION BY query ORDER BY processed_at)
    )
    SELECT line_id, query, processed_at, previous_at,
           (len(list_distinct(texts || earlier)) - len(list_distinct(earlier)))::INT AS entered,
           (len(list_distinct(texts || earlier)) - len(list_distinct(texts)))::INT AS dropped,
           texts[1] IS DISTINCT FROM earlier[1] AS top_changed
    FROM paired WHERE previous_at IS NOT NULL AND texts IS DISTINCT FROM earlier
"""
