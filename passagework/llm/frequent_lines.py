"""Remove lines repeated across a host's documents, such as menus, notices and signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.arrays import Words, as_lists, as_structs, list_offsets
from passagework.llm.frames import prefilter_by_keys, sliced_udf, text_column
from passagework.operators.skew import unique_column_name
from passagework.sources.scratch import Scratch, stage

_LINES_SCHEMA = (
    "words bigint, lines array<struct<line: bigint, number: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing frequent lines and flagging documents as ``depleted``.

    A line is removed if it appears in more than ``max_documents`` of a host's documents and in more
    than ``max_share`` of them. A line in more than ``ceiling`` documents is removed regardless of
    its share, so templates are also removed on large hosts. A document with removed lines is
    flagged as ``depleted`` if fewer than ``min_words`` words, or less than ``min_share`` of its
    words, remain.
    """

    max_documents: int = 3
    max_share: float = 0.005
    min_words: int = 20
    min_share: float = 0.5
    ceiling: int = 10


def remove_frequent_lines(
    documents: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Drop frequent lines from ``text``; add ``removed_lines``, ``removed_words`` and ``depleted``.

    Lines are compared after normalising case, whitespace and numbers. Frequencies count distinct
    texts and ignore ids, so duplicate pages and rows do not make their lines look like boilerplate.
    A null host forms its own group. Blank lines are always kept, so null and empty texts are
    unchanged and are not flagged as ``depleted``. All input rows are returned.
    """
    host_key = F.xxhash64(F.col(host_col).cast("string"))
    page_key = F.struct(
        host_key.alias("host"), F.unhex(F.md5(text_column())).alias("text")
    )
    with Scratch(documents.sparkSession) as scratch:
        hashed = sliced_udf(_hash_lines, _LINES_SCHEMA)(text_column()).alias("hashed")
        pages = documents.select(page_key.alias("page"), hashed).select(
            "page", "hashed.*"
        )
        removals = stage(
            _find_lines_to_remove(
                scratch.stage(pages.dropDuplicates(["page"])), thresholds, scratch
            )
        )

    key = unique_column_name(documents, "_page")
    removal_col = unique_column_name(documents, "_loss")
    joined = documents.withColumn(key, page_key).join(
        removals.toDF(key, removal_col), key, "left"
    )
    line_numbers = F.col(removal_col)["numbers"]
    return joined.withColumns(
        {
            "text": sliced_udf(_remove_lines, "string")(text_column(), line_numbers),
            "removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
                "long"
            ),
            "removed_words": F.coalesce(F.col(removal_col)["words"], F.lit(0)),
            "depleted": F.coalesce(F.col(removal_col)["depleted"], F.lit(False)),
        }
    ).drop(key, removal_col)


def _find_lines_to_remove(
    pages: DataFrame, thresholds: LineThresholds, scratch: Scratch
) -> DataFrame:
    """Return ``(page, loss)`` removal details for each distinct page that has frequent lines."""
    host = F.col("page.host").alias("host")
    host_counts = scratch.stage(pages.groupBy(host).agg(F.count("*").alias("pages")))
    occurrences = pages.select(
        host, F.explode(F.array_distinct("lines.line")).alias("line")
    )
    line_counts = (
        occurrences.groupBy("host", "line")
        .count()
        .filter(F.col("count") > thresholds.max_documents)
    )
    is_frequent = F.col("count") > F.least(
        F.col("pages") * thresholds.max_share, F.lit(thresholds.ceiling)
    )
    host_line = F.struct("host", "line").alias("host_line")
    frequent = scratch.stage(
        line_counts.join(host_counts, "host").filter(is_frequent).select(host_line)
    )

    lines = pages.select("page", host, "words", F.inline("lines")).select(
        "*", host_line
    )
    removed = prefilter_by_keys(lines, frequent, "host_line").join(
        frequent, "host_line", "left_semi"
    )
    remaining = F.col("words") - F.sum("length")
    removal = F.struct(
        F.collect_list("number").alias("numbers"),
        F.sum("length").alias("words"),
        (
            (remaining < thresholds.min_words)
            | (remaining < F.col("words") * thresholds.min_share)
        ).alias("depleted"),
    )
    return removed.groupBy("page", "words").agg(removal.alias("loss")).drop("words")


def _hash_lines(texts: pa.Array) -> pa.StructArray:
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), "[0-9]+", "0")
    lines_by_text = pc.split_pattern(normalised, "\n")
    words = Words(lines_by_text.flatten())
    line_offsets = list_offsets(lines_by_text)
    non_blank = np.flatnonzero(words.counts)
    offsets = np.searchsorted(non_blank, line_offsets)
    lines = as_structs(
        line=words.sequence_hashes(words.offsets[non_blank], words.counts[non_blank]),
        number=non_blank - np.repeat(line_offsets[:-1], np.diff(offsets)),
        length=words.counts[non_blank],
    )
    return as_structs(
        words=np.diff(words.offsets[line_offsets]), lines=as_lists(lines, offsets)
    )


def _remove_lines(texts: pa.Array, numbers: pa.ListArray) -> pa.Array:
    def drop_lines(text: str, to_remove: set[int]) -> str:
        lines = enumerate(text.split("\n"))
        return "\n".join(line for number, line in lines if number not in to_remove)

    pairs = zip(texts.to_pylist(), numbers.to_pylist())
    return pa.array(
        [
            drop_lines(text, set(indices)) if indices else text
            for text, indices in pairs
        ],
        texts.type,
    )
