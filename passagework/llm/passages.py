"""Find exact duplicate passages, regardless of paragraph boundaries.

Every window of ``width`` words has a one-row MinHash band, its *anchor*: the minimum hash of its
shingles. Adjacent windows usually share an anchor and form a *run* (winnowing; Schleimer et al.,
2003), so only one row per run is shuffled. If all runs of an anchor are identical, they are
deduplicated as whole runs. Only the remaining runs are compared window by window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.llm.arrays import Words, as_lists, as_structs, list_sums
from passagework.llm.frames import document_key, prefilter_by_keys, sliced_udf
from passagework.sources.scratch import Scratch

_RUN_FIELDS = "anchor: bigint, content: bigint, start: bigint, end: bigint"
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class _RunFinder:
    width: int
    with_windows: bool

    def of(self, texts: DataFrame) -> DataFrame:
        fields = (
            f"{_RUN_FIELDS}, windows: array<bigint>"
            if self.with_windows
            else _RUN_FIELDS
        )
        runs = sliced_udf(self._find, f"array<struct<{fields}>>")("text")
        return texts.select(document_key().alias("key"), "text").select(
            "key", F.inline(runs)
        )

    def _find(self, texts: pa.Array) -> pa.ListArray:
        words = Words(pc.ascii_lower(texts))
        window_starts, window_offsets = words.windows(self.width)
        window_hashes = words.sequence_hashes(window_starts, self.width)
        shingle_words = (self.width + 2) // 3
        shingle_starts = np.arange(len(words.starts) - shingle_words + 1)
        shingle_hashes = words.sequence_hashes(shingle_starts, shingle_words)
        anchors = _sliding_minimum(shingle_hashes, self.width - shingle_words + 1)[
            window_starts
        ]

        is_boundary = np.ones(len(window_hashes) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[window_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        offsets = np.searchsorted(bounds, window_offsets)
        starts = window_starts[bounds[:-1]] - np.repeat(
            words.offsets[:-1], np.diff(offsets)
        )
        fields = {
            "anchor": anchors[bounds[:-1]],
            "content": list_sums(window_hashes, bounds),
            "start": starts,
            "end": starts + np.diff(bounds) + self.width - 1,
        }
        if self.with_windows:
            fields["windows"] = as_lists(window_hashes, bounds)
        return as_lists(as_structs(**fields), offsets)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_repeated_passages(texts: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Return word spans covering every ``width``-word window that occurs in an earlier document.

    Spans are ``(key, start, end)`` rows and may overlap. Words are compared by 64-bit hash,
    ignoring ASCII case.
    """
    runs_df = scratch.stage(_RunFinder(width, with_windows=False).of(texts))
    is_uniform = (F.min("content") == F.max("content")).alias("uniform")
    anchors_df = scratch.stage(
        _find_cross_document_values(runs_df, "anchor", is_uniform)
    )
    shared_runs_df = prefilter_by_keys(runs_df, anchors_df, "anchor").join(
        anchors_df, "anchor"
    )
    shared_runs_df = scratch.stage(shared_runs_df.drop("anchor", "content"))

    mixed_anchors_df = anchors_df.filter(~F.col("uniform"))
    candidate_ids_df = shared_runs_df.filter(~F.col("uniform")).select("key.doc_id")
    candidate_runs_df = _RunFinder(width, with_windows=True).of(
        prefilter_by_keys(texts, candidate_ids_df, "doc_id")
    )
    candidate_runs_df = prefilter_by_keys(
        candidate_runs_df, mixed_anchors_df, "anchor"
    ).join(mixed_anchors_df, "anchor", "left_semi")
    windows_df = scratch.stage(
        candidate_runs_df.select("key", "start", "windows")
    ).select("key", "start", F.posexplode("windows").alias("step", "window"))
    start = F.col("start") + F.col("step")
    windows_df = windows_df.select(
        "key", "window", start.alias("start"), (start + width).alias("end")
    )
    repeated_df = scratch.stage(_find_cross_document_values(windows_df, "window"))
    return _select_later_occurrences(shared_runs_df.filter("uniform")).union(
        _select_later_occurrences(windows_df.join(repeated_df, "window"))
    )


def _order() -> Column:
    return F.coalesce(F.col("key.doc_id").cast("long"), F.lit(_MAX_ID))


def _find_cross_document_values(
    df: DataFrame, value_col: str, *extra_aggs: Column
) -> DataFrame:
    id_aggs = F.min(_order()).alias("first_id"), F.max(_order()).alias("last_id")
    id_ranges_df = df.groupBy(value_col).agg(*id_aggs, *extra_aggs)
    return id_ranges_df.filter(F.col("first_id") < F.col("last_id")).drop("last_id")


def _select_later_occurrences(df: DataFrame) -> DataFrame:
    return df.filter(_order() > F.col("first_id")).select("key", "start", "end")
