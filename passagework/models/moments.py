"""Distributed aggregation of fixed-size statistics over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passagework.functions.arrow import to_matrix, to_vectors

Statistic = Callable[[pa.RecordBatch], np.ndarray]


def sum_statistic(
    df: DataFrame, statistic: Statistic, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``statistic`` over all record batches. It must return a matrix of the given ``shape``.

    Each task computes a partial sum, and these are merged after a shuffle on the matrix row index.
    The driver therefore collects only one matrix, regardless of the number of tasks.
    """

    def merge_sums(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
        matrix = np.zeros(shape)
        np.add.at(matrix, np.asarray(sums["row"]), to_matrix(sums["sums"], shape[1]))
        return matrix

    partials = _compute_partial_sums(df, statistic, shape)
    return merge_sums(
        _compute_partial_sums(partials.repartition("row"), merge_sums, shape).toArrow()
    )


def _compute_partial_sums(
    df: DataFrame, statistic: Statistic, shape: tuple[int, int]
) -> DataFrame:
    """Sum ``statistic`` within each partition and return the nonzero matrix rows."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += statistic(batch)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "sums": to_vectors(total[nonzero_rows])}
        )

    return df.mapInArrow(sum_batches, "row bigint, sums array<double>")
