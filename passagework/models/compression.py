"""Vector compression for ``(id, vector)`` entries: scalar and product quantization, and PCA."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.arrow import squared_norms, to_matrix, to_vectors
from passagework.models import kmeans
from passagework.models.moments import sum_statistic
from passagework.plans.concurrency import run_concurrently


def quantize(entries: DataFrame) -> DataFrame:
    """Quantize vectors to int8. ``codes * step`` restores each value to within half a step."""
    max_abs = F.greatest(F.abs(F.array_min("vector")), F.abs(F.array_max("vector")))
    divisor = F.when(F.col("step") > 0, F.col("step")).otherwise(1.0)
    codes = F.transform("vector", lambda value: F.rint(value / divisor).cast("tinyint"))
    with_step = entries.withColumn("step", max_abs.cast("double") / 127)
    return with_step.select("id", "step", codes.alias("codes"))


@dataclass(frozen=True)
class ProductQuantizer:
    """Product quantization (Jégou et al., 2011): encodes each subvector (block) as one byte."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, entries: DataFrame, dimension: int, blocks: int = 8
    ) -> "ProductQuantizer":
        """Train a codebook of up to 256 centres for each block."""
        if dimension % blocks:
            raise ValueError(
                f"{dimension} values cannot be cut into {blocks} equal blocks"
            )
        width = dimension // blocks

        def fit_codebook(block: int) -> np.ndarray:
            subvectors = entries.select(
                F.slice("vector", block * width + 1, width).alias("vector")
            )
            centres = kmeans.train_centres(
                subvectors, width, 256, far_apart=True, iterations=8
            )
            return centres.astype(np.float32)

        return cls(
            run_concurrently(
                entries.sparkSession, *(partial(fit_codebook, b) for b in range(blocks))
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "ProductQuantizer":
        rows = table.toArrow().sort_by("code")
        blocks = range(pc.max(rows["block"]).as_py() + 1)
        return cls(
            [to_matrix(rows.filter(pc.field("block") == b)["values"]) for b in blocks]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the codebooks as ``(block, code, values)`` rows."""
        sizes = [len(codebook) for codebook in self.codebooks]
        columns = {
            "block": np.repeat(np.arange(len(sizes)), sizes),
            "code": np.concatenate([np.arange(size) for size in sizes]),
            "values": to_vectors(np.vstack(self.codebooks)),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def encode(self, entries: DataFrame) -> DataFrame:
        """Encode each entry's vector, returning ``(id, codes)`` rows."""
        codebooks = self.codebooks

        @F.arrow_udf("array<int>")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            blocks = np.hsplit(to_matrix(vectors), len(codebooks))
            return to_vectors(
                np.column_stack(list(map(kmeans.nearest_centre, blocks, codebooks)))
            )

        return entries.select("id", encode_vectors("vector").alias("codes"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the vector reconstructed from ``codes``."""
        codebooks = self.codebooks

        @F.arrow_udf("array<float>")
        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            blocks = [
                codebook[column]
                for codebook, column in zip(codebooks, to_matrix(codes).T)
            ]
            return to_vectors(np.hstack(blocks))

        return encoded.withColumn("decoded", reconstruct_vectors("codes"))


@dataclass(frozen=True)
class Projection:
    """PCA projection onto the orthonormal directions of highest variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, entries: DataFrame, dimension: int, components: int) -> "Projection":
        """Fit the principal components in a single pass over all entries."""
        if not 1 <= components <= dimension:
            raise ValueError(
                f"the components must number from 1 to {dimension}, not {components}"
            )

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            # Prepend a column of ones so one Gram matrix holds the count, sums and cross-products.
            augmented = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch["vector"], dimension)]
            )
            return augmented.T @ augmented

        totals = sum_statistic(
            entries.select("vector"), compute_moments, (dimension + 1, dimension + 1)
        )
        moments = totals / max(totals[0, 0], 1)
        mean = moments[0, 1:]
        _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        return cls(mean, eigenvectors.T[::-1][:components].copy())

    @classmethod
    def from_table(cls, table: DataFrame) -> "Projection":
        row = table.first()
        return cls(np.array(row["mean"]), np.array(row["directions"]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the projection as a single ``(mean, directions)`` row."""
        row = {"mean": [self.mean.tolist()], "directions": [self.directions.tolist()]}
        return spark.createDataFrame(pa.table(row))

    def project(self, df: DataFrame) -> DataFrame:
        """Replace ``vector`` with its projection (``reduced``) and squared error (``residual``)."""
        mean, directions = self.mean, self.directions

        @F.arrow_udf("reduced array<double>, residual double")
        def project_vectors(vectors: pa.Array) -> pa.Array:
            centred = to_matrix(vectors, len(mean)) - mean
            reduced = centred @ directions.T
            fields = [
                to_vectors(reduced),
                pa.array(squared_norms(centred - reduced @ directions)),
            ]
            return pa.StructArray.from_arrays(fields, ["reduced", "residual"])

        projected = df.withColumn("vector", project_vectors("vector"))
        return projected.select(*df.drop("vector").columns, "vector.*")
