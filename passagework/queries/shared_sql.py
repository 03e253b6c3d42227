"""DuckDB SQL fragments shared by multiple queries."""

from passagework.functions.text import WHITE_SPACE

_WHITE_SPACE = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)

ENTRY_COLUMNS = "id, chunk, source, chunk_index, title, chunk_size, embeddings"

FLAT_LOG = """(
    SELECT id, chunk, unnest(metadata), processed_at, processed_dt, embeddings FROM chunk_log
)"""

FLAT_INDEX = "(SELECT id, chunk, unnest(metadata), embeddings FROM vector_index)"

WITHDRAWN_DOCUMENTS = """(
    SELECT string_split(path, '/')[-1] AS document, max(withdrawn_at) AS withdrawn_at
    FROM withdrawals WHERE document <> '' GROUP BY ALL
)"""


def with_document(relation: str) -> str:
    reversed_parts = "string_split(reverse(id), reverse('_chunk_'))"
    source_from_id = f"left(id, -length({reversed_parts}[1]) - length('_chunk_'))"
    return f"(SELECT *, coalesce(source, {source_from_id}) AS document FROM {relation})"


def trim_whitespace(text: str) -> str:
    return f"trim({text}, {_WHITE_SPACE})"


def format_utc(timestamp: str, pattern: str = "%Y-%m-%d") -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp})), '{pattern}')"


def usable(vector: str) -> str:
    finite_values = f"list_filter({vector}, lambda value: isfinite(value))"
    return f"coalesce(len({vector}) = 64 AND len({finite_values}) = 64, false)"


def distance(left: str, right: str) -> str:
    diffs = f"list_transform(list_zip({left}, {right}), lambda pair: pair[1]::DOUBLE - pair[2])"
    return f"round(list_sum(list_transform({diffs}, lambda gap: gap * gap)), 6)"


def newest(condition: str = "true", log: str = FLAT_LOG) -> str:
    """Select the latest record per id among those that match ``condition``."""
    return f"""(
        SELECT * FROM {log} WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY id
            ORDER BY processed_at DESC NULLS LAST, chunk, processed_dt,
                     source, chunk_index, title, chunk_size, embeddings
        ) = 1
    )"""


def split_into_chunks(items: str, chunk_size: int = 750, overlap: int = 100) -> str:
    """Split trimmed ``(path, item_index, text)`` into ``(path, item_index, position, chunk)``."""
    return f"""(
        WITH RECURSIVE
        pieces (path, item_index, place, piece, marks) AS (
            SELECT path, item_index, [1]::BIGINT[], text,
                   [chr(10) || chr(10), chr(10), '.', '!', '?', ' ', '']
            FROM {items}
            UNION ALL
            SELECT path, item_index, list_append(place, n), if(n = 1, part, mark || part), later
            FROM (
                SELECT path, item_index, place, mark,
                       marks[list_position(marks, mark) + 1:] AS later,
                       unnest(string_split(piece, mark)) AS part,
                       generate_subscripts(string_split(piece, mark), 1) AS n
                FROM (
                    SELECT *, list_filter(marks, lambda m: contains(piece, m))[1] AS mark
                    FROM pieces WHERE length(piece) >= {chunk_size}
                )
            )
        ),
        short AS (
            SELECT *, sum(length(piece)) OVER (
                PARTITION BY path, item_index, parent, run ORDER BY place
            )::BIGINT AS cut
            FROM (
                SELECT *, place[:-2] AS parent, count(*) FILTER (length(piece) >= {chunk_size}) OVER (
                    PARTITION BY path, item_index, place[:-2] ORDER BY place
                ) AS run
                FROM pieces
            )
            WHERE length(piece) BETWEEN 1 AND {chunk_size} - 1
        ),
        spans (path, item_index, place, text, cuts, start) AS (
            SELECT path, item_index, min(place), string_agg(piece, '' ORDER BY place),
                   list(cut ORDER BY place), 0::BIGINT
            FROM short GROUP BY path, item_index, parent, run
            UNION ALL
            SELECT path, item_index, place, text, cuts,
                   list_filter(cuts, lambda c: c >= least_start)[1]
            FROM (
                SELECT *, len(list_filter(cuts, lambda c: c <= start + {chunk_size})) AS fitting,
                       greatest(cuts[fitting] - {overlap}, cuts[fitting + 1] - {chunk_size})
                           AS least_start
                FROM spans WHERE cuts[-1] > start + {chunk_size}
            )
        )
        SELECT path, item_index,
               (row_number() OVER (PARTITION BY path, item_index ORDER BY place, start) - 1)::INT
                   AS position,
               chunk
        FROM (
            SELECT *, list_filter(cuts, lambda c: c <= start + {chunk_size})[-1] AS stop,
                   {trim_whitespace("text[start + 1:stop]")} AS chunk
            FROM spans
        )
        WHERE chunk <> ''
    )"""


def _with_normalized_vector(texts: str, contributions: str, dimension: int) -> str:
    """Add a ``vector`` column to ``texts``: the L2-normalized sum of token contributions."""
    return rf"""(
        WITH texts AS (SELECT * FROM {texts}),
        words AS (
            SELECT text, unnest(regexp_extract_all(lower(text), '\pL+')) AS token
            FROM (SELECT DISTINCT text FROM texts)
        ),
        sums AS (
            SELECT text, place, sum(value::DOUBLE) AS value FROM ({contributions}) GROUP BY ALL
        ),
        vectors AS (
            SELECT text, map(list(place), list(value)) AS sums, sqrt(sum(value * value)) AS size
            FROM sums GROUP BY text
        )
        SELECT texts.*, if(texts.text IS NULL, NULL, list_transform(
            range({dimension}), lambda place: coalesce(sums[place] / nullif(size, 0), 0)::FLOAT
        )) AS vector
        FROM texts LEFT JOIN vectors USING (text)
    )"""


def with_embedding(
    texts: str, weights_column: str = "vector_v1", dimension: int = 64
) -> str:
    """Add a ``vector`` column that embeds ``text`` using the token vectors."""
    contributions = f"""
        SELECT text, unnest(range({dimension})) AS place, unnest({weights_column}) AS value
        FROM words JOIN token_vectors USING (token)
    """
    return _with_normalized_vector(texts, contributions, dimension)


def hashed(texts: str) -> str:
    """Add a ``vector`` column that embeds ``text`` using feature hashing."""
    contributions = """
        SELECT text, ('0x' || md5(token)[1:2])::BIGINT % 64 AS place,
               1 - 2 * (('0x' || md5(token)[3:4])::INT % 2) AS value
        FROM words
    """
    return _with_normalized_vector(texts, contributions, 64)


def top(pairs: str, partition_by: str, k: int = 3) -> str:
    """Select the ``k`` nearest pairs per partition and add their ``rank``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, id)::INT AS rank
        FROM {pairs} QUALIFY rank <= {k}
    )"""


def question_entry_pairs(
    index: str = FLAT_INDEX, weights_column: str = "vector_v1", dimension: int = 64
) -> str:
    """Cross join questions with index entries and compute the ``distance`` of each pair."""
    questions = (
        "(SELECT query_id, query AS text FROM questions WHERE query IS NOT NULL)"
    )
    return f"""(
        SELECT query_id, vector, entry.*, chunk AS text,
               {distance("vector", "embeddings")} AS distance
        FROM {with_embedding(questions, weights_column, dimension)}, {index} AS entry
    )"""
