"""Substring deduplication: remove text that already appears in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.arrays import (
    Words,
    as_lists,
    as_structs,
    list_offsets,
    list_sums,
    lengths_to_offsets,
)
from passagework.llm.frames import (
    sliced_udf,
    text_column,
    with_struct_fields,
    left_join_sparse,
)
from passagework.llm.paragraphs import LshSettings, find_repeated_paragraphs
from passagework.llm.passages import find_repeated_passages
from passagework.operators.skew import unique_column_name
from passagework.sources.scratch import Scratch, stage

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_REMOVAL_SCHEMA = f"text string, removed_spans {_SPANS_SCHEMA}, removed_words bigint"


def remove_repeats(
    documents: DataFrame, settings: LshSettings = LshSettings()
) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``removed_spans`` and ``removed_words``.

    A paragraph is removed if its near-duplicate cluster first appears in a document with a smaller
    id. Paragraph similarity misses passages pasted into the middle of a paragraph, so any
    ``settings.min_words`` consecutive words found in a document with a smaller id are also removed.
    Spans are zero-based, end-exclusive word offsets into the original text.

    All rows are returned. Texts without duplicates, including null and empty ones, are unchanged.
    Text repeated only within a document is kept, and rows sharing an id count as one document.
    Null ids sort last. A text with all its words removed becomes an empty string.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", text_column().alias("text"))
    with Scratch(spark) as paragraph_scratch:
        with Scratch(spark) as scratch:
            paragraph_spans = paragraph_scratch.stage(
                find_repeated_paragraphs(texts, settings, scratch)
            )
        with Scratch(spark) as scratch:
            spans = paragraph_spans.union(
                find_repeated_passages(texts, settings.min_words, scratch)
            )
            sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
            spans_by_key = stage(
                spans.groupBy("key").agg(sorted_spans.alias("finding"))
            )

    spans_col = unique_column_name(documents, "_spans")
    joined, remaining = left_join_sparse(documents, spans_by_key, spans_col)
    unchanged = F.struct(
        text_column().alias("text"),
        F.array().cast(_SPANS_SCHEMA).alias("removed_spans"),
        F.lit(0).cast("long").alias("removed_words"),
    )
    deduped = sliced_udf(_remove_spans_batch, _REMOVAL_SCHEMA).asNondeterministic()(
        text_column(), spans_col
    )
    return (
        with_struct_fields(joined, deduped)
        .union(with_struct_fields(remaining, unchanged))
        .drop(spans_col)
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, offsets = Words(texts), list_offsets(spans)
    flat_spans = np.column_stack(
        [np.asarray(field) for field in spans.flatten().flatten()]
    )
    merged = [
        _merge_spans(row_spans) for row_spans in np.split(flat_spans, offsets[1:-1])
    ]
    deduped_texts = [
        _remove_spans(words, row, row_spans) if len(row_spans) else texts[row].as_py()
        for row, row_spans in enumerate(merged[: len(texts)])
    ]
    starts, ends = np.concatenate(merged).T.copy()
    offsets = lengths_to_offsets([len(row_spans) for row_spans in merged[: len(texts)]])
    return as_structs(
        text=pa.array(deduped_texts, texts.type),
        removed_spans=as_lists(as_structs(start=starts, end=ends), offsets),
        removed_words=list_sums(ends - starts, offsets),
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    if len(spans) < 2:
        return spans
    starts = spans[:, 0]
    max_ends = np.maximum.accumulate(spans[:, 1])
    has_gap = starts[1:] > max_ends[:-1]
    return np.column_stack(
        [starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]]
    )


def _remove_spans(words: Words, row: int, spans: np.ndarray) -> str:
    """Remove spans from a text. An interior gap becomes a newline if it had one, else a space."""
    first_word, end_word = words.offsets[row : row + 2]
    position, text_end = words.byte_offsets[row : row + 2]
    parts = []
    for start, end in spans + first_word:
        byte_start = words.ends[start - 1] if start > first_word else position
        byte_end = words.starts[end] if end < end_word else text_end
        parts.append(words.data[position:byte_start].tobytes())
        if start > first_word and end < end_word:
            parts.append(
                b"\n" if ord("\n") in words.data[byte_start:byte_end] else b" "
            )
        position = byte_end
    return b"".join([*parts, words.data[position:text_end].tobytes()]).decode(
        errors="replace"
    )
