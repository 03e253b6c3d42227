"""Cluster sets by verified Jaccard similarity, using an inverted index to find candidates.

Candidate pairs are never materialised. Identical sets are deduplicated into one node. Posting lists
with the same leader node are merged into a group, and each group is verified within one task, which
emits at most one link per member. Oversized groups, such as many edits of one page, lose no links
either: their members are reindexed by their rarest edits, those similar to a central leader are
linked to it, and only the unmatched members are compared with the rest, in tiles of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.arrow import rebatch_by_key
from passagework.llm.arrays import list_offsets, list_sums, lengths_to_offsets
from passagework.llm.components import connected_components
from passagework.llm.frames import prefilter_by_keys
from passagework.sources.scratch import Scratch

SET = "struct<fingerprint: binary, shingles: array<bigint>>"

# A set counts as one tile member per this many shingles, which bounds a tile's size in bytes.
_SHINGLES_PER_MEMBER = 8192

# Oversized groups are first verified in partitions of this many blocks of unmatched members. The
# partitions grow each round, as long as there are enough to be much cheaper than a full comparison.
_FIRST_PART_BLOCKS = 4
_PART_GROWTH = 8
_LEAST_PARTS = 5


@dataclass(frozen=True)
class SimilaritySettings:
    """The similarity threshold for linking two sets, and the number of sets compared per tile.

    ``screen`` is an optional cheap prefilter: given a sorted set and a list of candidates, it
    selects those that need an exact comparison. ``tile_size`` affects the plan but not the result.
    """

    threshold: float
    tile_size: int = 128
    screen: Callable[[np.ndarray, list[np.ndarray]], np.ndarray] | None = None

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    def reached(self, overlap, union):
        """Check ``overlap / union >= threshold`` in integer arithmetic, for arrays or columns."""
        numerator, denominator = self._ratio()
        return overlap * denominator >= union * numerator

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap that a set of this size needs to reach the threshold."""
        numerator, denominator = self._ratio()
        return F.ceil(size * numerator / denominator)

    def _ratio(self) -> tuple[int, int]:
        return Fraction(round(self.threshold * 10**6), 10**6).as_integer_ratio()

    def components(self, sets: list[np.ndarray], joined: np.ndarray) -> np.ndarray:
        """Return the index of each set's component root. ``joined`` sets are already connected."""
        sizes = np.array([len(values) for values in sets])
        labels = np.where(joined, joined.argmax(), np.arange(len(sets)))
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            if self.screen and len(candidates):
                candidates = candidates[
                    self.screen(sets[i], [sets[j] for j in candidates])
                ]
            if not len(candidates):
                continue
            other_values = np.concatenate([sets[j] for j in candidates])
            found = (
                sets[i].take(sets[i].searchsorted(other_values), mode="clip")
                == other_values
            )
            overlap = list_sums(found, lengths_to_offsets(sizes[candidates]))
            similar = candidates[
                self.reached(overlap, sizes[i] + sizes[candidates] - overlap)
            ]
            for label in set(labels[similar].tolist()):
                labels[labels == label] = labels[i]
        return labels


def cluster_similar_sets(
    signed: DataFrame,
    min_matches: Column,
    load_full_sets: Callable[[DataFrame], DataFrame],
    similarity: SimilaritySettings,
    scratch: Scratch,
) -> DataFrame:
    """Assign each distinct set to a cluster, returning ``(fingerprint, class_id, first_id)``.

    ``signed`` has ``doc_id``, ``fingerprint``, ``size`` and the signature ``values`` of non-empty
    sets. Similar sets must share at least ``min_matches`` of those values. ``load_full_sets`` takes
    a DataFrame with a ``doc_id`` and returns ``(fingerprint, shingles)`` for at least those
    documents. ``first_id`` is the cluster's smallest ``doc_id``; ``class_id`` is an opaque id.
    """
    deduped = signed.groupBy("fingerprint", "size", "values").agg(
        F.min("doc_id").alias("doc_id")
    )
    nodes = scratch.stage(deduped.withColumn("node", F.monotonically_increasing_id()))
    signatures = nodes.select("node", "size", "values", min_matches.alias("needed"))
    index = _build_prefix_index(signatures, scratch).withColumnRenamed(
        "all_holders", "centrality"
    )
    entries = _with_leaders(
        index.select("value", "node", "size", "centrality"), scratch
    )
    groups = scratch.stage(entries.select("leader", "node", "size").distinct())

    grouped = nodes.join(groups, "node", "left_semi")
    candidates = scratch.stage(grouped.select("node", "fingerprint", "doc_id"))
    loaded = prefilter_by_keys(
        load_full_sets(candidates), candidates, "fingerprint"
    ).dropDuplicates(["fingerprint"])
    sets = scratch.stage(
        loaded.join(candidates, "fingerprint").select("node", "shingles")
    )

    roots = connected_components(
        _find_links(groups, sets, similarity, scratch), scratch
    )
    class_id = F.coalesce("root", "node").alias("class_id")
    clustered = candidates.join(roots, "node", "left").select(
        "node", "doc_id", class_id
    )
    first_ids = scratch.stage(
        clustered.groupBy("class_id").agg(F.min("doc_id").alias("first_id"))
    )
    assignments = clustered.drop("doc_id").join(first_ids, "class_id")
    return nodes.join(assignments, "node", "left").select(
        "fingerprint",
        F.coalesce("class_id", "node").alias("class_id"),
        F.coalesce("first_id", "doc_id").alias("first_id"),
    )


def _find_shared_values(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Explode ``values`` and keep those in multiple nodes, with their frequency as ``holders``."""
    entries = nodes.withColumn("value", F.explode("values")).drop("values")
    frequencies = entries.groupBy("value").agg(F.count("*").alias("holders"))
    shared = scratch.stage(frequencies.filter(F.col("holders") > 1))
    return prefilter_by_keys(entries, shared, "value").join(shared, "value")


def _build_prefix_index(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Index each node by the shortest prefix of its rarest ``values`` that cannot miss a match.

    Two nodes that share their ``needed`` number of values are both indexed by the rarest of those
    (prefix filtering; Chaudhuri et al., 2006). Boilerplate therefore creates no long posting lists,
    and a node with too many unique values is not indexed at all. ``remaining`` counts the node's
    values from the indexed one onwards. ``all_holders`` and ``most_holders`` are the sum and the
    maximum of the frequencies of its shared values.
    """
    node_columns = nodes.drop("values").columns
    by_node = _find_shared_values(nodes, scratch).groupBy(node_columns)
    ordered = by_node.agg(
        F.sort_array(F.collect_list(F.struct("holders", "value")))["value"].alias(
            "values"
        ),
        F.count("*").alias("shared"),
        F.sum("holders").alias("all_holders"),
        F.max("holders").alias("most_holders"),
    )
    prefix_length = (F.col("shared") - F.col("needed") + 1).cast("int")
    prefix = F.posexplode(F.slice("values", 1, prefix_length)).alias("place", "value")
    entries = ordered.filter(prefix_length > 0).select("*", prefix)
    remaining = (F.col("shared") - F.col("place")).alias("remaining")
    return entries.select(
        *node_columns, "value", remaining, "all_holders", "most_holders"
    )


def _with_leaders(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each posting list's ``leader`` and ``least_size``, dropping single-node lists.

    The leader is the most central node, so the posting lists of near duplicates mostly merge into
    one group led by the original document.
    """
    entries = scratch.stage(entries)
    leader = F.max(F.struct("centrality", "node"))["node"]
    posting_lists = entries.groupBy("value").agg(
        leader.alias("leader"),
        F.min("size").alias("least_size"),
        F.count("*").alias("length"),
    )
    return entries.join(
        scratch.stage(posting_lists.filter(F.col("length") > 1)), "value"
    )


def _member_weight() -> Column:
    return F.ceil(F.col("size") / _SHINGLES_PER_MEMBER)


def _find_links(
    groups: DataFrame, sets: DataFrame, similarity: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    weights = groups.groupBy("leader").agg(F.sum(_member_weight()).alias("weight"))
    oversized_leaders = scratch.stage(
        weights.filter(F.col("weight") > similarity.tile_size)
    )
    tiles = groups.join(oversized_leaders, "leader", "left_anti").select(
        "leader",
        F.lit(0).cast("long").alias("tile"),
        "node",
        F.lit(False).alias("joined"),
    )
    links = _verify(tiles, sets, similarity)
    if oversized_leaders.isEmpty():
        return links
    oversized = groups.join(oversized_leaders, "leader")
    member_sets = scratch.stage(
        prefilter_by_keys(sets, oversized, "node").join(oversized, "node", "left_semi")
    )
    members = _regroup_by_leader(
        _merge_oversized_groups(oversized, oversized_leaders, scratch),
        member_sets,
        similarity,
        scratch,
    )
    return links.union(
        _link_oversized_groups(members, member_sets, similarity, scratch)
    )


def _merge_oversized_groups(
    groups: DataFrame, leaders: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge each group into the largest one containing its leader, since they mostly overlap."""
    leader_rows = groups.join(
        leaders.select(F.col("leader").alias("node")), "node", "left_semi"
    )
    largest = leader_rows.groupBy("node").agg(
        F.max(F.struct("weight", "leader"))["leader"]
    )
    reassigned = groups.join(
        scratch.stage(largest.toDF("leader", "new_leader")), "leader"
    )
    return reassigned.select(
        F.col("new_leader").alias("leader"), "node", "size"
    ).distinct()


def _join_shingle_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    return members.join(sets, "node").join(
        sets.toDF("leader", "leader_shingles"), "leader"
    )


def _build_group_prefix_index(
    groups: DataFrame, sets: DataFrame, similarity: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Apply ``_build_prefix_index`` to the full sets within each oversized group.

    All shingles that a member shares with its leader are collapsed into one value, the group's most
    frequent. The cost for near duplicates therefore scales with their edits, not their text length.
    """
    edits = F.array_except("shingles", "leader_shingles").alias("edits")
    diffs = scratch.stage(
        _join_shingle_sets(groups, sets).select("leader", "node", "size", edits)
    )
    edit_hashes = F.transform("edits", lambda shingle: F.xxhash64("leader", shingle))
    n_collapsed = F.col("size") - F.size("edits") - 1
    nodes = diffs.select(
        *("leader", "node", "size"),
        n_collapsed.alias("unlisted"),
        (similarity.least_overlap(F.col("size")) - n_collapsed).alias("needed"),
        F.array_append(edit_hashes, F.xxhash64("leader")).alias("values"),
    )
    total_frequency = F.col("all_holders") + F.col("unlisted") * F.col("most_holders")
    return _build_prefix_index(nodes, scratch).select(
        *("value", "node", "size"),
        (F.col("remaining") + F.col("unlisted")).alias("remaining"),
        (total_frequency / F.col("size")).alias("centrality"),
    )


def _regroup_by_leader(
    groups: DataFrame, sets: DataFrame, similarity: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Regroup so that each similar pair shares a group; ``joined`` members match their leader."""
    entries = _with_leaders(
        _build_group_prefix_index(groups, sets, similarity, scratch), scratch
    )
    # Positional filter: a pair is found by its rarest shared shingle, so overlap <= ``remaining``.
    min_union = F.col("size") + F.col("least_size") - F.col("remaining")
    candidates = entries.filter(similarity.reached(F.col("remaining"), min_union))
    with_sets = _join_shingle_sets(
        candidates.select("leader", "node", "size").distinct(), sets
    )
    overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("long")
    matched = similarity.reached(
        overlap, F.col("size") + F.size("leader_shingles") - overlap
    )
    return scratch.stage(
        with_sets.select("leader", "node", "size", matched.alias("joined"))
    )


def _link_oversized_groups(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    scratch: Scratch,
) -> DataFrame:
    """Compare each unmatched member with its whole group, unless an earlier round connects it.

    Groups with many unmatched members are first verified within hash partitions. This links a
    transitively connected group at linear cost, leaving only the rest for the full comparison.
    """
    links = members.filter("joined").select("node", "leader")
    partition_blocks = _FIRST_PART_BLOCKS
    while True:
        grids = scratch.stage(
            _plan_tile_grids(members, similarity.tile_size, partition_blocks)
        )
        links = links.union(
            _verify(_build_unmatched_tiles(members, grids), sets, similarity)
        )
        pending = grids.filter(F.col("parts") > 1)
        if pending.isEmpty():
            return links
        links = connected_components(links, scratch)
        members = members.join(pending, "leader", "left_semi")
        members = _mark_largest_component(members, links, scratch)
        partition_blocks *= _PART_GROWTH


def _plan_tile_grids(
    members: DataFrame, tile_size: int, partition_blocks: int
) -> DataFrame:
    """Count the partitions, and half-tile blocks in each, for groups with unmatched members."""

    def count_blocks(condition: Column) -> Column:
        return 2 * F.sum(F.when(condition, _member_weight()).otherwise(0)) / tile_size

    outer = count_blocks(~F.col("joined"))
    inner = count_blocks(F.col("joined"))
    n_partitions = F.when(
        outer >= _LEAST_PARTS * partition_blocks, F.ceil(outer / partition_blocks)
    ).otherwise(1)
    grids = members.groupBy("leader").agg(
        n_partitions.alias("parts"),
        F.ceil(outer / n_partitions).alias("outer"),
        F.greatest(F.ceil(inner / n_partitions), F.lit(1)).alias("inner"),
    )
    return grids.filter(F.col("outer") > 0)


def _build_unmatched_tiles(members: DataFrame, grids: DataFrame) -> DataFrame:
    """Pair each block of unmatched members with every other block in its partition."""
    matched = F.col("joined")
    outer = F.col("outer")
    inner = F.col("inner")
    node_hash = F.xxhash64("node")
    n_blocks = outer + inner
    block = F.when(matched, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    partner = F.explode(
        F.sequence(F.lit(0), F.when(matched, outer).otherwise(n_blocks) - 1)
    )
    assigned = members.join(grids, "leader").withColumn("block", block)
    paired = assigned.withColumn("partner", partner).filter(
        F.col("block") != F.col("partner")
    )
    partition = F.pmod(F.xxhash64("node", "parts"), "parts")
    tile = (partition * n_blocks + F.least("block", "partner")) * n_blocks + F.greatest(
        "block", "partner"
    )
    return paired.select("leader", tile.alias("tile"), "node", "joined")


def _mark_largest_component(
    members: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Mark the members of each group's largest connected component as ``joined``."""
    root = F.coalesce("root", "node").alias("root")
    labelled = members.join(roots, "node", "left").select(
        "leader", "node", "size", root
    )
    by_group = labelled.groupBy("leader", "root").count().groupBy("leader")
    largest = scratch.stage(
        by_group.agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    )
    matched = (F.col("root") == F.col("largest")).alias("joined")
    return scratch.stage(
        labelled.join(largest, "leader").select("leader", "node", "size", matched)
    )


def _verify(
    tiles: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    keys = ["leader", "tile"]

    def link_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_ids in rebatch_by_key(batches, keys):
            lists = rows["shingles"].combine_chunks()
            shingles = np.split(np.asarray(lists.flatten()), list_offsets(lists)[1:-1])
            nodes = np.asarray(rows["node"])
            matched = np.asarray(rows["joined"])
            components = np.empty(len(nodes), np.intp)
            min_nodes = nodes.copy()
            for start, end in pairwise(lengths_to_offsets(np.bincount(tile_ids))):
                tile = slice(start, end)
                components[tile] = start + similarity.components(
                    shingles[tile], matched[tile]
                )
            np.minimum.at(min_nodes, components, nodes)
            roots = min_nodes[components]
            yield pa.record_batch({"one": nodes, "other": roots}).filter(nodes != roots)

    partitioned = (
        tiles.join(sets, "node").repartition(*keys).sortWithinPartitions(*keys)
    )
    return partitioned.mapInArrow(link_tiles, "one bigint, other bigint")
