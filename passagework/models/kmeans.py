"""MLlib k-means training on a full ``vector`` column, and cluster assignment within tasks."""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from passagework.functions.arrow import iter_row_slices, squared_norms, to_matrix
from passagework.models.moments import sum_statistic

# Centres are broadcast, so cap their total size: 256 MB, or 43,690 centres of dimension 768.
MAX_CENTRE_VALUES = 1 << 25


class ConvergenceWarning(UserWarning):
    """k-means reached the maximum number of passes without converging."""


@dataclass(frozen=True)
class Clustering:
    """The centres used to assign vectors (``anchors``) and the resulting cluster ``means``."""

    anchors: np.ndarray
    means: np.ndarray


def train_centres(
    vectors: DataFrame,
    dimension: int,
    num_clusters: int,
    *,
    far_apart: bool,
    iterations: int,
) -> np.ndarray:
    """Train up to ``num_clusters`` centres. Empty input yields a single centre at the origin.

    ``far_apart`` selects k-means|| initialization, which gives the lowest error but favours
    outliers. Otherwise initialization is random, which gives balanced cluster sizes.
    """
    if num_clusters * dimension > MAX_CENTRE_VALUES:
        raise ValueError(
            f"{num_clusters} centres of {dimension} values are too many to broadcast"
        )
    if num_clusters < 2 or vectors.isEmpty():
        return np.zeros((1, dimension))
    init_mode = "k-means||" if far_apart else "random"
    # The block solver fails when duplicate vectors leave fewer than k distinct centres.
    estimator = KMeans(
        k=num_clusters, initMode=init_mode, maxIter=iterations, seed=0, solver="row"
    )
    model = estimator.fit(vectors.select(array_to_vector("vector").alias("features")))
    return np.array(model.clusterCenters())


def refine_centres(
    vectors: DataFrame,
    centres: np.ndarray,
    tolerance: float = 0.01,
    max_passes: int = 50,
) -> Clustering:
    """Run Lloyd's algorithm until convergence, warning if ``max_passes`` is exhausted first.

    Convergence means that reassigning every vector to its nearest mean would reduce the squared
    error by at most the fraction ``tolerance``. MLlib's stopping criterion cannot guarantee this.
    """
    previous_centres = centres
    means, _, error_at_means = _lloyd_pass(vectors, previous_centres)
    for _ in range(max_passes):
        next_means, error_after_reassignment, next_error = _lloyd_pass(vectors, means)
        if error_after_reassignment >= (1 - tolerance) * error_at_means:
            break
        previous_centres = means
        means = next_means
        error_at_means = next_error
    else:
        warnings.warn(
            f"clusters still move after {max_passes} passes", ConvergenceWarning, 2
        )
    return Clustering(previous_centres, means)


def centre_scores(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to each centre, minus the row's squared norm."""
    scores = (-2.0 * matrix.astype(np.float64, copy=False)) @ centres.T
    scores += squared_norms(centres)
    return scores


def nearest_centre(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre."""
    labels = np.empty(len(matrix), np.int32)
    for row_slice in iter_row_slices(len(matrix), min(len(centres), 4096)):
        labels[row_slice] = centre_scores(matrix[row_slice], centres).argmin(axis=1)
    return labels


def _lloyd_pass(
    vectors: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Run one Lloyd iteration; return the means and the squared error before and after updating."""
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def compute_cluster_totals(batch: pa.RecordBatch) -> np.ndarray:
        """Return the row count, squared error and sum of residuals for each cluster."""
        matrix = to_matrix(batch["vector"])
        labels = nearest_centre(matrix, centres_bc.value)
        residuals = matrix - centres_bc.value[labels]
        columns = [np.ones(len(matrix)), squared_norms(residuals), *residuals.T]
        return np.column_stack(
            [np.bincount(labels, col, len(centres_bc.value)) for col in columns]
        )

    shape = (len(centres), centres.shape[1] + 2)
    totals = sum_statistic(vectors.select("vector"), compute_cluster_totals, shape)
    centres_bc.unpersist()
    shifts = totals[:, 2:] / np.maximum(totals[:, :1], 1)
    error = totals[:, 1].sum()
    return centres + shifts, error, error - totals[:, 0] @ squared_norms(shifts)
