"""Find near-duplicate paragraphs across documents with MinHash LSH."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.llm.arrays import (
    ShingleSets,
    Words,
    as_lists,
    as_structs,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)
from passagework.llm.frames import (
    document_key,
    prefilter_by_keys,
    sliced_udf,
    left_join_sparse,
)
from passagework.llm.linking import SET, SimilaritySettings, cluster_similar_sets
from passagework.sources.scratch import Scratch

_SIGNATURES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, joined: boolean, fingerprint: binary, size: bigint, "
    "values: array<bigint>>>"
)
_SHINGLES_SCHEMA = (
    "array<struct<paragraph: struct<start: bigint, end: bigint, joined: boolean, size: bigint, "
    "class_id: bigint>, shingle: bigint, start: bigint, end: bigint>>"
)


def tune_bands(threshold: float, recall: float, num_hashes: int) -> tuple[int, int]:
    """Return the most selective ``(bands, rows)`` meeting the recall for pairs at the threshold."""
    for rows in range(num_hashes, 0, -1):
        bands = num_hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    raise ValueError(
        f"{num_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class LshSettings:
    """MinHash LSH settings for comparing paragraphs.

    A paragraph is a line of at least ``min_words`` words, or consecutive shorter lines joined to
    reach that length. Given enough neighbouring text, every short line starts one paragraph and
    ends another, so a passage is segmented the same way in any context. Two paragraphs match if
    their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A signature's ``hashes`` are banded so that a pair exactly at the threshold is
    found with probability at least ``recall``; the probability increases with similarity.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 64
    recall: float = 0.999
    tile_size: int = 128

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("min_words must be at least 1")
        tune_bands(self.threshold, self.recall, self.hashes)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd 32-bit multipliers that permute the shingle hashes, one per row of each band."""
        bands, rows = tune_bands(self.threshold, self.recall, self.hashes)
        seeds = mix_hash64(np.arange(1, bands * rows + 1, dtype=np.uint64))
        return (seeds.astype(np.uint32) | 1).reshape(bands, rows)

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's paragraphs with word span, set fingerprint, set size and band keys."""
        paragraphs, span_fields, offsets = self._paragraphs(texts)
        shingle_sets = ShingleSets(paragraphs, self.shingle_words)
        shingles = shingle_sets.values.astype(np.uint32)
        bands = len(self._multipliers)
        band_keys = np.tile(
            mix_hash64(np.arange(bands, dtype=np.uint64)), (len(paragraphs), 1)
        )
        for band, multipliers in enumerate(self._multipliers):
            for multiplier in multipliers:
                min_hashes = np.minimum.reduceat(
                    shingles * multiplier, shingle_sets.offsets[:-1]
                )
                band_keys[:, band] = mix_hash64(band_keys[:, band] + min_hashes)
        values = as_lists(band_keys.ravel(), np.arange(len(paragraphs) + 1) * bands)
        signatures = as_structs(
            **span_fields,
            fingerprint=shingle_sets.fingerprints(),
            size=shingle_sets.sizes,
            values=values,
        )
        return as_lists(signatures, offsets)

    def full_sets(self, texts: pa.Array) -> pa.ListArray:
        paragraphs, _, offsets = self._paragraphs(texts)
        return as_lists(ShingleSets(paragraphs, self.shingle_words).to_arrow(), offsets)

    def placed_shingles(
        self, texts: pa.Array, paragraphs: pa.ListArray
    ) -> pa.ListArray:
        """Return each shingle of the given paragraphs with the word span of its enclosing lines."""
        lines_by_text = pc.split_pattern(pc.ascii_lower(texts), "\n")
        words = Words(lines_by_text.flatten())
        offsets = list_offsets(paragraphs)
        flat_paragraphs = paragraphs.flatten()
        starts, ends = (
            np.asarray(flat_paragraphs.field(name)) for name in ("start", "end")
        )
        widths = np.minimum(ends - starts, self.shingle_words)
        counts = ends - starts - widths + 1
        paragraph_idx = np.repeat(np.arange(len(flat_paragraphs)), counts)
        text_starts = np.repeat(
            words.offsets[list_offsets(lines_by_text)[:-1]], np.diff(offsets)
        )
        shingle_starts = concat_ranges(starts + text_starts, counts)
        bounds = words.offsets
        shingles = as_structs(
            paragraph=flat_paragraphs.take(paragraph_idx),
            shingle=words.sequence_hashes(shingle_starts, widths[paragraph_idx]),
            start=bounds[bounds.searchsorted(shingle_starts, "right") - 1]
            - text_starts[paragraph_idx],
            end=bounds[bounds.searchsorted(shingle_starts + widths[paragraph_idx])]
            - text_starts[paragraph_idx],
        )
        return as_lists(shingles, lengths_to_offsets(counts)[offsets])

    def _paragraphs(
        self, texts: pa.Array
    ) -> tuple[pa.Array, dict[str, np.ndarray], np.ndarray]:
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        line_offsets = list_offsets(lines_by_text)
        word_counts = Words(lines).counts
        nonblank_idx = np.flatnonzero(word_counts)
        bounds = lengths_to_offsets(word_counts[nonblank_idx])
        line_offsets = nonblank_idx.searchsorted(line_offsets)
        starts, ends = self._line_ranges(bounds, line_offsets)
        offsets = starts.searchsorted(line_offsets)
        sizes = ends - starts
        text_starts = np.repeat(bounds[line_offsets[:-1]], np.diff(offsets))
        paragraph_lines = as_lists(
            lines.take(nonblank_idx[concat_ranges(starts, sizes)]),
            lengths_to_offsets(sizes),
        )
        span_fields = {
            "start": bounds[starts] - text_starts,
            "end": bounds[ends] - text_starts,
            "joined": sizes > 1,
        }
        return (
            pc.binary_join(paragraph_lines, pa.scalar(" ", lines.type)),
            span_fields,
            offsets,
        )

    def _line_ranges(
        self, bounds: np.ndarray, line_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each paragraph's half-open line range, given the word offset of each line."""
        line_idx = np.arange(len(bounds))
        starts = np.append(
            line_idx, bounds.searchsorted(bounds - self.min_words, "right") - 1
        )
        ends = np.append(bounds.searchsorted(bounds + self.min_words), line_idx)
        # A paragraph must not cross the boundary of a text or of a long line.
        long_lines = np.flatnonzero(np.diff(bounds) >= self.min_words)
        breaks = np.sort(np.concatenate([line_offsets, long_lines, long_lines + 1]))
        within_segment = breaks.searchsorted(starts, "right") == breaks.searchsorted(
            ends
        )
        is_valid = within_segment & (starts >= 0) & (ends < len(bounds))
        return np.divmod(
            np.unique(starts[is_valid] * len(bounds) + ends[is_valid]), len(bounds)
        )


def find_repeated_paragraphs(
    texts: DataFrame, settings: LshSettings, scratch: Scratch
) -> DataFrame:
    """Return ``(key, start, end)`` word spans of paragraphs clustered with an earlier document's.

    Paragraphs that collide in a band are verified by exact Jaccard similarity, and a cluster is a
    connected component of the verified pairs. For a multi-line paragraph, the span is trimmed to
    the lines that match earlier documents.
    """
    signatures = F.inline(sliced_udf(settings.signatures, _SIGNATURES_SCHEMA)("text"))
    keyed_df = texts.select("doc_id", document_key().alias("key"), "text")
    signatures_df = scratch.stage(keyed_df.select("doc_id", "key", signatures))

    def compute_shingle_sets(candidates_df: DataFrame) -> DataFrame:
        shingle_sets = sliced_udf(settings.full_sets, f"array<{SET}>")("text")
        return prefilter_by_keys(texts, candidates_df, "doc_id").select(
            F.inline(shingle_sets)
        )

    similarity = SimilaritySettings(settings.threshold, settings.tile_size)
    clusters_df = cluster_similar_sets(
        signatures_df, F.lit(1), compute_shingle_sets, similarity, scratch
    )
    clustered_df = scratch.stage(
        signatures_df.drop("values").join(clusters_df, "fingerprint")
    )
    single_line_df = clustered_df.filter(
        _is_later_document("first_id") & ~F.col("joined")
    ).select("key", "start", "end")

    multi_line_df = clustered_df.filter(
        _is_later_document("first_id") & F.col("joined")
    )
    members_df = scratch.stage(
        _select_cluster_members(clustered_df, multi_line_df, scratch)
    )
    first_docs_df = scratch.stage(
        members_df.groupBy("fingerprint").agg(F.min("doc_id").alias("holder_id"))
    )
    with_first_doc_df = scratch.stage(members_df.join(first_docs_df, "fingerprint"))
    exact_duplicates_df = with_first_doc_df.filter(
        _is_later_document("holder_id") & F.col("joined")
    ).select("key", "start", "end")

    originals_df = with_first_doc_df.filter(~_is_later_document("holder_id"))
    near_duplicates_df = originals_df.filter(
        _is_later_document("first_id") & F.col("joined")
    )
    to_verify_df = _select_cluster_members(originals_df, near_duplicates_df, scratch)
    return single_line_df.union(exact_duplicates_df).union(
        _verify_joined_lines(texts, to_verify_df, settings, scratch)
    )


def _is_later_document(first_id_col: str) -> Column:
    return ~F.col("doc_id").eqNullSafe(F.col(first_id_col))


def _select_cluster_members(
    paragraphs: DataFrame, selected_df: DataFrame, scratch: Scratch
) -> DataFrame:
    cluster_ids_df = scratch.stage(selected_df.select("class_id").distinct())
    return prefilter_by_keys(paragraphs, cluster_ids_df, "class_id").join(
        cluster_ids_df, "class_id", "left_semi"
    )


def _verify_joined_lines(
    texts: DataFrame, paragraphs: DataFrame, settings: LshSettings, scratch: Scratch
) -> DataFrame:
    """Return ``(key, start, end)`` of joined lines that match earlier documents in their cluster.

    Multi-line paragraphs overlap, so transitive matches can extend a cluster from a duplicate into
    new text. A paragraph therefore counts only if the fraction of its shingles seen earlier meets
    the threshold. Its span runs from the first to the last line containing such a shingle, which
    preserves a new heading above duplicated text.
    """
    paragraph = F.struct("start", "end", "joined", "size", "class_id")
    doc_paragraphs_df = scratch.stage(
        paragraphs.groupBy("key").agg(F.collect_set(paragraph).alias("finding"))
    )
    candidates_df = left_join_sparse(texts, doc_paragraphs_df, "paragraphs")[0].filter(
        F.col("paragraphs").isNotNull()
    )
    shingle_spans = sliced_udf(settings.placed_shingles, _SHINGLES_SCHEMA)(
        "text", "paragraphs"
    )
    shingles_df = candidates_df.select(
        "doc_id", document_key().alias("key"), F.inline(shingle_spans)
    )
    shingles_df = scratch.stage(
        shingles_df.withColumn("class_id", F.col("paragraph.class_id"))
    )
    join_keys = ["class_id", "shingle"]
    first_docs_df = scratch.stage(
        shingles_df.groupBy(join_keys).agg(F.min("doc_id").alias("first_id"))
    )
    repeated_df = (
        shingles_df.filter("paragraph.joined")
        .join(first_docs_df, join_keys)
        .filter(_is_later_document("first_id"))
    )
    spans_df = repeated_df.groupBy("key", "paragraph").agg(
        F.count_distinct("shingle").alias("said"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    meets_threshold = SimilaritySettings(settings.threshold).reached(
        F.col("said"), F.col("paragraph.size")
    )
    return spans_df.filter(meets_threshold).select("key", "start", "end")
