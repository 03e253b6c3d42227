"""Approximate search with an inverted file (IVF) index: each query probes only its nearest cells.

Queries and entries follow the schemas in ``operators.nearest``. Distances are always exact; only
candidate selection is approximate.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.arrow import iter_row_slices, to_matrix
from passagework.models.kmeans import centre_scores, nearest_centre
from passagework.operators.nearest import (
    MAX_BLOCK_VALUES,
    knn_join_packed,
    knn_join_tiled,
)
from passagework.operators.scoring import Selection
from passagework.operators.skew import top_n_per_key
from passagework.sources.scratch import stage

# A cell is skewed if its size exceeds this multiple of the mean cell size.
_SKEW_FACTOR = 6
# Packs hold whole cells and vary in size, so leave headroom below the block limit.
_PACK_VALUES = MAX_BLOCK_VALUES * 3 // 4


def assign_cells(entries: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add a ``cell`` column with the index of the nearest centre."""
    centres_bc = entries.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("int")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centre(
                to_matrix(vectors, centres_bc.value.shape[1]), centres_bc.value
            )
        )

    return entries.withColumn("cell", find_nearest_cell("vector"))


def cell_sizes(entries: DataFrame, num_cells: int) -> np.ndarray:
    """Count the entries in each cell."""
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_cells, np.int64)
    sizes[np.asarray(counts["cell"])] = np.asarray(counts["count"])
    return sizes


def pack_cells(centres: np.ndarray, sizes: np.ndarray, num_packs: int) -> np.ndarray:
    """Group nearby cells into ``num_packs`` packs of similar entry count; return each cell's pack.

    Cells are recursively bisected along the first principal component of their centres.
    """
    packs = np.zeros(len(sizes), np.int32)
    stack = [(np.flatnonzero(sizes), 0, num_packs)]
    while stack:
        cells, pack_id, parts = stack.pop()
        packs[cells] = pack_id
        if parts > 1 and len(cells) > 1:
            centred = centres[cells] - centres[cells].mean(axis=0)
            cells = cells[np.linalg.svd(centred, full_matrices=False).U[:, 0].argsort()]
            half = parts // 2
            cumulative_sizes = sizes[cells].cumsum()
            split = (
                np.abs(
                    cumulative_sizes[:-1] - cumulative_sizes[-1] * half / parts
                ).argmin()
                + 1
            )
            stack += [
                (cells[:split], pack_id, half),
                (cells[split:], pack_id + half, parts - half),
            ]
    return packs


class Cells:
    """An IVF index: entries with a ``cell`` column, plus the centre and size of each cell."""

    def __init__(self, entries: DataFrame, centres: np.ndarray, sizes: np.ndarray):
        self._entries = entries
        self._numbers = np.flatnonzero(sizes).astype(np.int32)
        self._sizes = sizes[self._numbers]
        sc = entries.sparkSession.sparkContext
        self._centres = sc.broadcast(centres[self._numbers])
        min_packs = int(sizes.sum()) * centres.shape[1] // _PACK_VALUES + 1
        self._packs = pack_cells(centres, sizes, max(min_packs, sc.defaultParallelism))

    def probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the minimum number of cells to probe to reach the target ``recall``.

        Recall is measured by running an exact search for all of the given queries.
        """
        join_keys = queries.drop("vector").columns
        hits = knn_join_tiled(
            queries, self._entries.select("id", "vector", "cell"), Selection(k)
        )
        probe_order = self._cells_to_probe(k, F.lit(len(self._numbers)))
        ranks = hits.join(queries, join_keys).select(
            F.array_position(probe_order, F.col("cell"))
        )
        counts = np.array(
            sorted(ranks.groupBy(ranks.columns).count().collect()) or [(1, 1)]
        )
        cumulative_hits = counts[:, 1].cumsum()
        return int(
            counts[cumulative_hits.searchsorted(recall * cumulative_hits[-1]), 0]
        )

    def search(self, queries: DataFrame, k: int, probes: int | Column) -> DataFrame:
        """Return the ``k`` nearest entries in each query's ``probes`` nearest cells.

        Additional cells are probed if those hold fewer than ``k`` entries. Cells that no query
        probes are not read, and a query's hits do not depend on the other queries.
        """
        routed = stage(
            queries.withColumn("cell", self._cells_to_probe(k, F.lit(probes)))
        )
        probed = routed.withColumn("cell", F.explode("cell"))
        cell_ids = probed.select("cell").distinct().toArrow()["cell"].to_pylist()
        entries = self._without_surplus_copies(
            self._entries.filter(_in_cells(cell_ids)), k
        )
        return knn_join_packed(routed, entries, Selection(k), "cell", self._packs)

    def neighbours(self, k: int, probes: int) -> DataFrame:
        """Build the entries' approximate k-NN graph as ``(id, rank, neighbor_id, distance)``."""
        queries = self._entries.select(F.col("id").alias("owner"), "vector")
        # Fetch one extra hit because each entry matches itself.
        candidates = self.search(queries, k + 1, probes).filter(
            F.col("id") != F.col("owner")
        )
        edges = top_n_per_key(candidates, ["owner"], ["distance", "id"], k)
        return edges.select(
            F.col("owner").alias("id"),
            "rank",
            F.col("id").alias("neighbor_id"),
            "distance",
        )

    def _without_surplus_copies(self, entries: DataFrame, k: int) -> DataFrame:
        """Keep the ``k`` lowest ids per vector in skewed cells; other duplicates cannot be hits."""
        skewed = self._numbers[
            self._sizes * len(self._sizes) > _SKEW_FACTOR * self._sizes.sum()
        ]
        if not len(skewed):
            return entries
        in_skewed_cell = _in_cells(skewed)
        pruned = top_n_per_key(entries.filter(in_skewed_cell), ["vector"], ["id"], k)
        return entries.filter(~in_skewed_cell).union(pruned.drop("rank"))

    def _cells_to_probe(self, k: int, probes: Column) -> Column:
        centres_bc = self._centres
        cell_ids = self._numbers
        sizes = self._sizes

        @F.arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array, probe_counts: pa.Array) -> pa.Array:
            centres = centres_bc.value
            probe_counts = np.asarray(probe_counts)
            matrix = to_matrix(vectors, centres.shape[1])
            max_probes = min(len(centres), probe_counts.max(initial=k))
            order = np.empty((len(matrix), max_probes), np.intp)
            for rows in iter_row_slices(
                len(matrix) if max_probes else 0, min(len(centres), 4096)
            ):
                scores = centre_scores(matrix[rows], centres)
                nearest = np.argpartition(scores, max_probes - 1, axis=1)[
                    :, :max_probes
                ]
                sort_indices = np.lexsort(
                    (nearest, np.take_along_axis(scores, nearest, axis=1))
                )
                order[rows] = np.take_along_axis(nearest, sort_indices, axis=1)
            entries_before = sizes[order].cumsum(axis=1) - sizes[order]
            probe_mask = (np.arange(max_probes) < probe_counts[:, None]) | (
                entries_before < k
            )
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, cell_ids[order[probe_mask]])

        return find_nearest_cells("vector", probes)


def _in_cells(cell_ids: Iterable[int]) -> Column:
    in_list = ", ".join(map(str, cell_ids))
    return F.expr(f"cell IN ({in_list})") if in_list else F.lit(False)
