"""Exact DuckDB reference SQL for some corpus queries, without sketches or approximate hashing."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

_WORDS_CTE = f"""
worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words, len(words) AS n_words
    FROM documents
),
placed AS (
    SELECT doc_id, n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(translate(word, '{ascii_uppercase}', '{ascii_lowercase}'), ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id,
    doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

LINE_RULE_VERDICTS = f"""
WITH {_WORDS_CTE},
phrases AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
        ) AS phrase
    FROM placed
    QUALIFY place <= n_words - 7
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), {_WORD_PATTERN}) AS normal
    FROM (
        SELECT doc_id, source, md5(body) AS page, unnest(string_split(body, chr(10))) AS line
        FROM worded
    )
    WHERE len(normal) > 0
),
hosts AS (
    SELECT source, count(*) AS pages FROM (SELECT DISTINCT source, text FROM documents) GROUP BY ALL
),
counted AS (
    SELECT doc_id, line, len(normal) AS length,
        count(DISTINCT page) OVER (PARTITION BY hosts.source, normal)
            > greatest(3, least(pages * 0.005, 10)) AS frequent
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
),
losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
        count(*) FILTER (frequent) AS lost_lines, sum(length) FILTER (frequent) AS lost_words
    FROM counted
    GROUP BY doc_id
),
figures AS (
    SELECT doc_id, n_words,
        length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        coalesce(lost_lines, 0) AS removed_lines,
        coalesce(lost_words, 0)::BIGINT AS removed_words
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT * EXCLUDE (removed_lines, removed_words),
    NOT base_failed
        AND (removed_lines = 0 OR n_words - removed_words >= greatest(20, n_words / 2)) AS kept,
    removed_lines, removed_words
FROM figures
"""
