"""Near-duplicate document detection with bottom-k MinHash sketches.

A document's sketch is its k smallest shingle hashes under a single hash function. An inverted index
on those values finds candidate pairs, the sketch of a pair's union estimates its Jaccard
similarity, and pairs that pass are verified on their full sets of 64-bit shingle hashes.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.arrays import (
    ShingleSets,
    as_lists,
    as_structs,
    lengths_to_offsets,
    concat_ranges,
)
from passagework.llm.frames import (
    document_key,
    prefilter_by_keys,
    sliced_udf,
    text_column,
    left_join_sparse,
)
from passagework.llm.linking import SET, SimilaritySettings, cluster_similar_sets
from passagework.operators.skew import top_n_per_key, unique_column_name
from passagework.sources.scratch import Scratch, stage

_SKETCH_SCHEMA = "fingerprint binary, size bigint, values array<bigint>"
_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BottomKSettings:
    """Settings for comparing documents with bottom-k sketches.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. Sketches of ``k`` values miss such a pair with a probability of at
    most ``miss_rate``, and exact verification rules out false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    k: int = 64
    miss_rate: float = 1e-9
    tile_size: int = 128

    @cached_property
    def least_matches(self) -> int:
        """The minimum number of shared values among the k smallest of a similar pair's union."""
        p, k = self.threshold, self.k
        binomial_pmf = (
            comb(k, hits) * p**hits * (1 - p) ** (k - hits) for hits in range(k)
        )
        return max(1, sum(tail <= self.miss_rate for tail in accumulate(binomial_pmf)))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets(texts, self.shingle_words)
        lengths = np.minimum(sets.sizes, self.k)
        values = as_lists(
            sets.values[concat_ranges(sets.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )
        return as_structs(
            fingerprint=sets.fingerprints(), size=sets.sizes, values=values
        )

    def full_sets(self, texts: pa.Array) -> pa.StructArray:
        return ShingleSets(texts, self.shingle_words).to_arrow()

    def estimate(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Estimate each candidate's Jaccard similarity to ``query``. All sets must be sorted."""
        merged = np.full((len(candidates), 2 * self.k), _PADDING)
        merged[:, self.k : self.k + len(query)] = query[: self.k]
        for row, candidate in zip(merged, candidates):
            row[: min(len(candidate), self.k)] = candidate[: self.k]
        merged.sort()
        in_both = np.zeros(merged.shape, bool)
        in_both[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_sketch = ((~in_both).cumsum(axis=1) <= self.k) & (merged != _PADDING)
        return (in_sketch & in_both).sum(axis=1) / (in_sketch & ~in_both).sum(axis=1)

    def plausible(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        return self.estimate(query, candidates) >= min(
            self.least_matches / self.k, self.threshold
        )


def find_near_duplicate_groups(
    documents: DataFrame, settings: BottomKSettings = BottomKSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. A text that is null or has no words has no shingles and is never
    linked. Duplicate rows get identical results, and rows that share only their id are compared as
    separate documents. Null ids sort last.
    """
    with Scratch(documents.sparkSession) as scratch:
        return stage(
            _assign_components(documents, settings, scratch).drop("key", "class_id")
        )


def drop_near_duplicates(
    documents: DataFrame, settings: BottomKSettings = BottomKSettings()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with ties broken by the smallest text.
    Rows whose text is null or has no words are always kept.
    """
    with Scratch(documents.sparkSession) as scratch:
        clustered = _assign_components(documents, settings, scratch).filter(
            F.col("class_id").isNotNull()
        )
        clustered = scratch.stage(clustered)
        kept_counts = clustered.filter("kept").groupBy("class_id").count()
        tied = clustered.join(
            scratch.stage(kept_counts.filter("count > 1")), "class_id", "left_semi"
        )
        affected = clustered.filter(~F.col("kept")).unionByName(tied)
        status = F.struct("class_id", "kept").alias("finding")
        statuses = stage(affected.select("key", status).distinct())
    status_col = unique_column_name(documents, "_finding")
    joined, unaffected = left_join_sparse(documents, statuses, status_col)
    candidates = joined.filter(F.col(status_col)["kept"]).select(
        F.col(status_col)["class_id"].alias("class_id"),
        "text",
        F.struct("*").alias("row"),
    )
    deduped = top_n_per_key(candidates, ["class_id"], ["text"], 1).select("row.*")
    return (
        unaffected.union(joined.filter(F.col(status_col).isNull()))
        .union(deduped)
        .drop(status_col)
    )


def _assign_components(
    documents: DataFrame, settings: BottomKSettings, scratch: Scratch
) -> DataFrame:
    similarity = SimilaritySettings(
        settings.threshold, settings.tile_size, settings.plausible
    )
    texts = documents.select("doc_id", text_column().alias("text"))
    sketch = sliced_udf(settings.sketches, _SKETCH_SCHEMA)("text").alias("sketch")
    keyed = texts.select("doc_id", document_key().alias("key"), sketch)
    sketches = scratch.stage(keyed.select("doc_id", "key", "sketch.*"))

    def load_full_sets(candidates: DataFrame) -> DataFrame:
        sets = sliced_udf(settings.full_sets, SET).asNondeterministic()("text")
        return (
            prefilter_by_keys(texts, candidates, "doc_id")
            .select(sets.alias("set"))
            .select("set.*")
        )

    signatures = sketches.filter(F.col("size") > 0)
    min_matches = F.least(
        similarity.least_overlap(F.col("size")), F.lit(settings.least_matches)
    )
    clusters = cluster_similar_sets(
        signatures, min_matches, load_full_sets, similarity, scratch
    )
    component_id = F.coalesce("first_id", "doc_id")
    return sketches.join(clusters, "fingerprint", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "key",
        "class_id",
    )
