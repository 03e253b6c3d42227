"""Conversions between Arrow batches and NumPy, for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows. Raise on nulls, non-finite values or mismatched dimensions."""
    if vectors.null_count:
        raise ValueError("a vector is null")
    sizes = np.asarray(pc.list_value_length(vectors))
    if dimension is None:
        dimension = int(sizes[0]) if len(sizes) else 0
    if len(mismatched_sizes := sizes[sizes != dimension]):
        raise ValueError(
            f"vector dimensions differ: {dimension} and {mismatched_sizes[0]}"
        )
    matrix = np.asarray(pc.list_flatten(vectors)).reshape(len(sizes), dimension)
    if not np.isfinite(matrix).all():
        raise ValueError("a vector holds a null, NaN or infinite value")
    return matrix


def to_vectors(matrix: np.ndarray, nulls: pa.Array | None = None) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, or to null where ``nulls`` is true."""
    num_rows, dimension = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * dimension
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=nulls)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. All-zero rows are unchanged."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row, in double precision."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def iter_row_slices(
    num_rows: int, values_per_row: int, max_values: int = 1 << 20
) -> Iterator[slice]:
    """Yield row slices sized so that temporary matrices hold about ``max_values`` values."""
    step = max(1, max_values // max(1, values_per_row))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by non-null keys so that no key spans two batches.

    Yield each table with an array of its rows' zero-based group indices within that table.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        key_changes = [
            np.asarray(pc.not_equal(table[key][1:], table[key][:-1]), bool)
            for key in keys
        ]
        group_ids = np.append(0, np.any(key_changes, axis=0).cumsum())
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        yield table[:last_group_start], group_ids[:last_group_start]
        pending_batches = table[last_group_start:].to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.zeros(len(table), np.int64)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Lazily yield ``(key, batches)`` groups from input sorted by non-null integer keys."""

    def iter_key_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack(
                [np.asarray(batch[key], np.int64) for key in keys]
            )
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for key, group in groupby(iter_key_slices(), lambda pair: pair[0]):
        yield key, (batch_slice for _, batch_slice in group)
