"""Score one block of queries against one block of entries within a task.

A matrix product gives approximate distances for the whole block, which prune nearly all pairs.
The remaining candidates are rescored in double precision, so the result is exact and independent
of how Spark partitions the data into blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.functions.arrow import (
    iter_row_slices,
    squared_norms,
    to_matrix,
    normalize_rows,
)

# Distances are rounded to this many decimals before they are compared.
DECIMALS = 6

# Join key that a query and an entry must share to be compared. A query may list several values.
SCOPE_COLUMN = "_scope"

# Up to this many pairs in a scope, brute-force scoring is faster than pruning.
_SMALL_PAIR_COUNT = 256
# Below this many queries, pruning duplicate entry vectors costs more than it can save.
_MIN_QUERIES_FOR_PRUNING = 16
# Query slices stop shrinking above this many entries: thinner matrices use the CPU cache poorly.
_WIDEST_COST = 1 << 14

# Subsets of a block, as (query row indices, entry row indices).
_Positions = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Selection:
    """Criteria for selecting a query's hits. Distance ties are broken by the smaller id.

    Attributes:
        k: Number of hits to keep.
        cosine: Use cosine distance (1 - cosine similarity) instead of squared Euclidean distance.
        radius: Keep all entries within this distance, ignoring ``k``.
        one_per: Entry column to deduplicate on, keeping the nearest entry for each value.
        k_per: Entry column to group by, keeping ``k`` hits for each value.
    """

    k: int = 3
    cosine: bool = False
    radius: float | None = None
    one_per: str | None = None
    k_per: str | None = None

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"the number of hits must be positive, not {self.k}")
        if (
            sum(
                option is not None for option in (self.radius, self.one_per, self.k_per)
            )
            > 1
        ):
            raise ValueError("radius, one_per and k_per exclude each other")

    @property
    def is_top_k(self) -> bool:
        """Whether the hits are simply the ``k`` nearest entries."""
        return self.radius is None and not (self.one_per or self.k_per)


def score_block(
    queries: pa.Table, entries: pa.Table, selection: Selection
) -> list[pa.RecordBatch]:
    """Return a block's hits: both sides' columns except vector and scope, plus ``distance``."""
    query_scopes, query_indices = _flatten_query_scopes(queries[SCOPE_COLUMN])
    entries = entries.filter(pc.is_in(entries[SCOPE_COLUMN], query_scopes.unique()))
    if not entries.num_rows:
        return []
    left = to_matrix(queries["vector"])
    right = to_matrix(entries["vector"], left.shape[1])
    if selection.cosine:
        # For vectors with squared norm 1/2, squared Euclidean distance equals cosine distance.
        left = normalize_rows(left) * np.sqrt(0.5)
        right = normalize_rows(right) * np.sqrt(0.5)
    group_column = selection.one_per or selection.k_per
    groups = (
        _dense_ranks(entries[group_column])
        if group_column
        else np.zeros(len(right), np.int64)
    )
    id_ranks = _dense_ranks(entries["id"])

    def apply_selection(*pairs: np.ndarray) -> list[np.ndarray]:
        rows, columns, distances = pairs
        top_indices = _select_top_pairs(
            rows, groups[columns], distances, id_ranks[columns], selection
        )
        return [values[top_indices] for values in pairs]

    partial_hits = []
    scopes = (
        (query_indices[rows], columns)
        for rows, columns in _group_by_scope(query_scopes, entries[SCOPE_COLUMN])
    )
    for rows, columns in _iter_candidate_pairs(
        scopes, left, right, groups, id_ranks, selection
    ):
        partial_hits.append(
            apply_selection(rows, columns, _pair_distances(left, right, rows, columns))
        )
    rows, columns, distances = map(np.concatenate, zip(*partial_hits))
    if pa.types.is_list(queries[SCOPE_COLUMN].type):
        rows, columns, distances = apply_selection(rows, columns, distances)
    hit_queries = queries.drop_columns(["vector", SCOPE_COLUMN]).take(rows)
    hit_entries = entries.drop_columns(["vector", SCOPE_COLUMN]).take(columns)
    names = [*hit_queries.column_names, *hit_entries.column_names, "distance"]
    return pa.table(
        [*hit_queries.columns, *hit_entries.columns, distances], names=names
    ).to_batches()


def _flatten_query_scopes(
    scopes: pa.ChunkedArray,
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the flattened query scopes and the query row index of each."""
    query_indices = np.arange(len(scopes))
    if not pa.types.is_list(scopes.type):
        return scopes, query_indices
    return pc.list_flatten(scopes), query_indices.repeat(
        np.asarray(pc.list_value_length(scopes))
    )


def _group_by_scope(
    query_scopes: pa.ChunkedArray, entry_scopes: pa.ChunkedArray
) -> _Positions:
    """Return the query indices and entry indices for each distinct entry scope."""
    scopes = entry_scopes.unique()

    def group_indices(values: pa.ChunkedArray) -> list[np.ndarray]:
        scope_ids = np.asarray(pc.index_in(values, scopes).fill_null(-1))
        order = np.argsort(scope_ids, kind="stable")
        return np.split(
            order, np.searchsorted(scope_ids[order], np.arange(len(scopes)))
        )[1:]

    return zip(group_indices(query_scopes), group_indices(entry_scopes))


def _iter_candidate_pairs(
    scopes: _Positions,
    left: np.ndarray,
    right: np.ndarray,
    groups: np.ndarray,
    id_ranks: np.ndarray,
    selection: Selection,
) -> _Positions:
    """Yield batches of candidate pairs, keeping each query's pairs within a scope together."""
    small_scope_pairs = []
    for query_rows, entry_rows in scopes:
        if len(query_rows) * len(entry_rows) <= _SMALL_PAIR_COUNT:
            small_scope_pairs.append(
                (
                    np.repeat(query_rows, len(entry_rows)),
                    np.tile(entry_rows, len(query_rows)),
                )
            )
            continue
        if selection.is_top_k and len(query_rows) >= _MIN_QUERIES_FOR_PRUNING:
            entry_rows = entry_rows[
                _prune_duplicate_vectors(
                    right[entry_rows], id_ranks[entry_rows], selection.k
                )
            ]
        entry_rows = entry_rows[np.argsort(groups[entry_rows], kind="stable")]
        for rows, columns in _iter_shortlists(
            left[query_rows], right[entry_rows], groups[entry_rows], selection
        ):
            yield query_rows[rows], entry_rows[columns]
    if small_scope_pairs:
        yield tuple(map(np.concatenate, zip(*small_scope_pairs)))


def _iter_shortlists(
    left: np.ndarray, right: np.ndarray, sorted_groups: np.ndarray, selection: Selection
) -> _Positions:
    """Yield the candidate pairs for each slice of queries, pruned by approximate distance."""
    left_sq_norms = squared_norms(left)
    right_sq_norms = squared_norms(right)
    scale = left_sq_norms.max() + right_sq_norms.max()
    dtype = np.float32 if scale < 1e4 else np.float64
    # Covers the product's floating-point error in both a distance and its bound, plus later rounding.
    tolerance = (
        2 * (left.shape[1] + 4) * float(np.finfo(dtype).eps) * scale + 2 / 10**DECIMALS
    )
    if selection.is_top_k:
        yield from _iter_shortlists_by_strips(left, right, selection, dtype, tolerance)
        return
    factors = -2 * right.astype(dtype).T
    offsets = right_sq_norms.astype(dtype)
    for query_slice in iter_row_slices(len(left), min(len(right), _WIDEST_COST)):
        # A query's squared norm is constant across its row, so it is omitted.
        approx_distances = left[query_slice].astype(dtype) @ factors
        approx_distances += offsets
        if selection.radius is None:
            bounds = _distance_upper_bounds(approx_distances, sorted_groups, selection)
        else:
            bounds = selection.radius - left_sq_norms[query_slice, None]
        candidates = np.flatnonzero(
            approx_distances <= (bounds + tolerance).astype(dtype)
        )
        yield candidates // len(right) + query_slice.start, candidates % len(right)


def _iter_shortlists_by_strips(
    left: np.ndarray,
    right: np.ndarray,
    selection: Selection,
    dtype: type,
    tolerance: float,
) -> _Positions:
    """Yield top-``k`` candidate pairs in one pass over the approximate distances.

    Entries are assigned to strips round-robin. Only strips with a minimum within the bound are rescanned.
    """
    num_entries, dimension = right.shape
    num_strips = min(num_entries, math.isqrt(selection.k * num_entries))
    strip_size = math.ceil(num_entries / num_strips)
    # A column of ones makes the product add each entry's squared norm. Padding gets the max distance.
    factors = np.zeros((strip_size * num_strips, dimension + 1), dtype)
    factors[:num_entries, :-1], factors[:num_entries, -1] = right, squared_norms(right)
    factors[num_entries:, -1] = np.finfo(dtype).max
    for query_slice in iter_row_slices(len(left), min(num_entries, _WIDEST_COST)):
        augmented_queries = np.pad(
            -2 * left[query_slice].astype(dtype), [(0, 0), (0, 1)], constant_values=1
        )
        approx_distances = (factors @ augmented_queries.T).reshape(
            strip_size, num_strips, len(augmented_queries)
        )
        minima = approx_distances.min(axis=0).T
        bounds = (
            _distance_upper_bounds(minima, np.arange(num_strips), selection) + tolerance
        ).astype(dtype)
        rows, candidate_strips = np.nonzero(minima <= bounds)
        strip_offsets, matches = np.nonzero(
            approx_distances[:, candidate_strips, rows] <= bounds[rows, 0]
        )
        yield rows[
            matches
        ] + query_slice.start, strip_offsets * num_strips + candidate_strips[matches]


def _distance_upper_bounds(
    approx_distances: np.ndarray, sorted_groups: np.ndarray, selection: Selection
) -> np.ndarray:
    """Return an upper bound on the approximate distance of any hit, per row or per pair."""
    _, starts, groups = np.unique(sorted_groups, return_index=True, return_inverse=True)
    if selection.k_per:
        bounds = np.minimum.reduceat(approx_distances, starts, axis=1)[:, groups]
        for _ in range(selection.k - 1):
            remaining = np.where(approx_distances > bounds, approx_distances, np.inf)
            bounds = np.minimum.reduceat(remaining, starts, axis=1)[:, groups]
        return bounds
    if not selection.one_per:
        # Any grouping gives a valid bound: k group minima come from k distinct entries.
        starts = np.arange(0, len(groups), max(1, len(groups) // (8 * selection.k)))
    minima = np.minimum.reduceat(approx_distances, starts, axis=1)
    kth = min(selection.k, len(starts)) - 1
    return np.partition(minima, kth, axis=1)[:, [kth]]


def _pair_distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the rounded squared distance between ``left[rows[i]]`` and ``right[columns[i]]``."""
    distances = np.empty(len(rows))
    for pair_slice in iter_row_slices(len(rows), left.shape[1]):
        diffs = np.subtract(
            left[rows[pair_slice]], right[columns[pair_slice]], dtype=np.float64
        )
        distances[pair_slice] = squared_norms(diffs)
    return np.floor(distances * 10**DECIMALS + 0.5) / 10**DECIMALS


def _select_top_pairs(
    rows: np.ndarray,
    groups: np.ndarray,
    distances: np.ndarray,
    id_ranks: np.ndarray,
    selection: Selection,
) -> np.ndarray:
    """Return the indices of the pairs that satisfy ``selection``."""
    if selection.radius is not None:
        return np.flatnonzero(distances <= selection.radius)
    distance_order = np.lexsort((id_ranks, distances))
    group_keys = rows * (groups.max() + 1) + groups
    if selection.one_per:
        return _first_n_per_key(
            _first_n_per_key(distance_order, group_keys, 1), rows, selection.k
        )
    return _first_n_per_key(distance_order, group_keys, selection.k)


def _prune_duplicate_vectors(
    matrix: np.ndarray, id_ranks: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` smallest ids per distinct vector; no others can be hits."""
    as_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    return _first_n_per_key(
        np.argsort(id_ranks), np.unique(as_bytes, return_inverse=True)[1], k
    )


def _first_n_per_key(order: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` indices per key from ``order``, preserving their order."""
    by_key = np.argsort(keys[order], kind="stable")
    sorted_keys = keys[order[by_key]]
    keep_mask = np.ones(len(order), dtype=bool)
    keep_mask[by_key[n:]] = sorted_keys[n:] != sorted_keys[:-n]
    return order[keep_mask]


def _dense_ranks(values: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.rank(values, tiebreaker="dense")).astype(np.int64) - 1
