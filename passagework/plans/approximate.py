"""A persisted inverted file (IVF) index and approximate nearest neighbour search jobs."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.arrow import to_matrix, to_vectors
from passagework.functions.vectors import squared_distance, vector_sum
from passagework.models import kmeans
from passagework.operators.cells import Cells, assign_cells, cell_sizes
from passagework.operators.evaluation import evaluate_against_exact
from passagework.operators.nearest import knn_join
from passagework.operators.scoring import Selection
from passagework.operators.search import DEFAULT_TOP_K, select_entry_vectors
from passagework.sources.scratch import Scratch, stage
from passagework.sources.stored import Batch, StoredTable

_MIN_CELLS = 8
_MIN_PROBES = 6
_ITERATIONS = 5


def default_num_cells(num_entries: int) -> int:
    """Return the default cell count, roughly ``sqrt(num_entries) / 4``.

    Routing a query to a cell costs as much as comparing it with thousands of entries there, so
    cells are four times as large as is usual for an in-memory index, and fewer are probed.
    """
    return math.isqrt(num_entries) // 4 + _MIN_CELLS


def default_num_probes(cells: int) -> int:
    """Return a probe count that grows sublinearly, so larger indexes scan a smaller fraction."""
    return min(cells, math.isqrt(cells) // 2 + _MIN_PROBES)


def train_cell_centroids(
    entries: DataFrame, dimension: int, cells: int | None = None
) -> np.ndarray:
    """Train k-means centroids on all entries to produce cells of similar size."""
    cells = cells or default_num_cells(entries.count())
    return kmeans.train_centres(
        entries, dimension, cells, far_apart=False, iterations=_ITERATIONS
    )


class CellIndex:
    """An IVF index of ``(id, vector)`` entries and any extra columns, partitioned by cell.

    Also stores each cell's centroid and size, and the default number of cells to probe.
    """

    def __init__(self, spark: SparkSession, location: str, dimension: int):
        self.dimension = dimension
        self.centres = StoredTable(
            spark,
            f"{location}/centres",
            "cell int, centre array<double>, size bigint",
            properties={"dimension": dimension},
        )
        self.entries = StoredTable(spark, f"{location}/entries", partition_by="cell")

    def exists(self) -> bool:
        return self.centres.exists()

    @property
    def probes(self) -> int:
        return self.centres.notes()["probes"]

    def build(
        self,
        entries: DataFrame,
        cells: int | None = None,
        probes: int | None = None,
        least_error: bool = False,
    ) -> None:
        """Train centroids on all entries and write a new index.

        With ``least_error``, half the cells are allocated to outliers, and all centroids are
        refined until convergence, with each centroid at its cell's mean.
        """
        if self.exists():
            raise FileExistsError(
                f"{self.entries.location} exists; build in a new location"
            )
        cells = cells or default_num_cells(entries.count())
        num_outlier_cells = cells // 2 if least_error else 0
        assignment_centroids = centroids = train_cell_centroids(
            entries, self.dimension, cells - num_outlier_cells
        )
        if least_error:
            outlier_centroids = kmeans.train_centres(
                entries,
                self.dimension,
                num_outlier_cells,
                far_apart=True,
                iterations=_ITERATIONS,
            )
            clustering = kmeans.refine_centres(
                entries, np.vstack([centroids, outlier_centroids[:num_outlier_cells]])
            )
            assignment_centroids = clustering.anchors
            centroids = clustering.means
        self.entries.replace(assign_cells(entries, assignment_centroids))
        self.centres.note(probes=probes or default_num_probes(len(centroids)))
        self._store_centres(centroids)

    def upsert(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Upsert entries by id, rewriting only the affected cell partitions."""
        centroids, _ = self._centres_and_sizes()
        with Scratch(self.entries.spark) as scratch:
            updates = scratch.stage(assign_cells(entries, centroids))
            replaced = self.entries.read().join(updates, "id", "left_semi")
            affected_cells = (
                updates.select("cell").union(replaced.select("cell")).distinct()
            )
            self.entries.rewrite_partitions(
                [row.cell for row in affected_cells.collect()],
                lambda existing: existing.join(updates, "id", "left_anti").unionByName(
                    updates
                ),
                batch,
            )
        self._store_centres(centroids)

    def calibrate(
        self, queries: DataFrame, recall: float, k: int = DEFAULT_TOP_K
    ) -> int:
        """Set the default probe count to the minimum that reaches ``recall`` on typical queries."""
        self.centres.note(probes=self.open().probes_for(queries, k, recall))
        return self.probes

    def open(self) -> Cells:
        """Open the current version of the index for searching, without scanning its entries."""
        return Cells(self.entries.read(), *self._centres_and_sizes())

    def search(
        self, queries: DataFrame, k: int = DEFAULT_TOP_K, probes: int | None = None
    ) -> DataFrame:
        """Search each query's ``probes`` nearest cells, defaulting to the stored probe count."""
        return self.open().search(queries, k, probes or self.probes)

    def centre_distances(self) -> DataFrame:
        """Return each entry's ``cell`` and squared ``distance`` to that cell's centroid."""
        # The centroids were within the broadcast size limit when they were trained.
        with_centroids = self.entries.read().join(
            F.broadcast(self.centres.read()), "cell"
        )
        return with_centroids.select(
            "id", "cell", squared_distance("vector", "centre").alias("distance")
        )

    def _centres_and_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        table = self.centres.read().toArrow().sort_by("cell")
        return to_matrix(table["centre"], self.dimension), np.asarray(table["size"])

    def _store_centres(self, centroids: np.ndarray) -> None:
        table = {
            "cell": np.arange(len(centroids), dtype=np.int32),
            "centre": to_vectors(centroids),
            "size": cell_sizes(self.entries.read(), len(centroids)),
        }
        self.centres.replace(
            self.centres.spark.createDataFrame(pa.table(table)).coalesce(1)
        )


def evaluate_recall_by_effort(
    queries: DataFrame,
    index: CellIndex,
    k: int = DEFAULT_TOP_K,
    probe_fractions: Sequence[float] = (0.25, 0.5, 1.0),
) -> DataFrame:
    """Compare approximate and exact hits for each query and 1-based ``effort`` level.

    Each level uses a fixed fraction of the index's default probe count, regardless of the queries.
    """
    queries, cells = stage(queries), index.open()
    probes = F.lit([math.ceil(fraction * index.probes) for fraction in probe_fractions])
    queries_with_effort = queries.withColumn(
        "effort", F.explode(F.sequence(F.lit(1), F.lit(len(probe_fractions))))
    )
    approximate_hits = cells.search(
        queries_with_effort, k, F.element_at(probes, F.col("effort"))
    )
    exact_hits = knn_join(
        queries, index.entries.read().select("id", "vector"), Selection(k)
    )
    return evaluate_against_exact(approximate_hits, exact_hits, "effort")


def build_knn_graph(
    entries: DataFrame,
    dimension: int,
    k: int = DEFAULT_TOP_K,
    probes: int | None = None,
) -> DataFrame:
    """Build an approximate k-NN graph of ``(id, vector)`` entries without a persisted index."""
    centroids = train_cell_centroids(entries, dimension)
    assigned = stage(assign_cells(entries, centroids))
    cells = Cells(assigned, centroids, cell_sizes(assigned, len(centroids)))
    return cells.neighbours(k, probes or default_num_probes(len(centroids)))


def build_document_knn_graph(
    index: DataFrame, dimension: int, k: int = DEFAULT_TOP_K, probes: int | None = None
) -> DataFrame:
    """Build an approximate k-NN graph of documents from their mean chunk vectors."""
    totals = (
        select_entry_vectors(index, "source")
        .filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(
            F.count("*").alias("chunks"), vector_sum("vector", dimension).alias("total")
        )
    )
    mean_vector = F.transform("total", lambda value: value / F.col("chunks")).alias(
        "vector"
    )
    documents = stage(totals.select(F.col("source").alias("id"), "chunks", mean_vector))
    edges = build_knn_graph(documents.drop("chunks"), dimension, k, probes)
    return edges.join(documents.select("id", "chunks"), "id").select(
        F.col("id").alias("source"),
        "rank",
        "chunks",
        F.col("neighbor_id").alias("related_source"),
        "distance",
    )
