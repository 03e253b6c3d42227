"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.arrow import iter_row_slices, to_matrix
from passagework.llm.vantage_tree import TreeSearch, build_tree
from passagework.operators.skew import top_n_per_key
from passagework.sources.scratch import Scratch, stage

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class TreeLayout:
    """Index sizing. Shards and query blocks hold about ``shard_values`` floats to bound tasks."""

    shard_values: int = 1 << 21
    min_shards: int = 8
    leaf_size: int = 128


@dataclass(frozen=True)
class TreeIndex:
    """A sharded vantage-point tree index.

    ``entries`` is a plain DataFrame with one row per vector, so it can be saved and reloaded.
    """

    entries: DataFrame
    layout: TreeLayout = TreeLayout()

    @classmethod
    def build(
        cls, vectors: DataFrame, layout: TreeLayout = TreeLayout()
    ) -> "TreeIndex":
        """Index every valid ``(vec_id, embedding)`` row.

        Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a
        null or non-finite value. Ids are deduplicated, keeping the smallest vector. Each dimension
        is indexed separately. Rows are sharded by id, so duplicate vectors spread across shards.
        """

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            order, radii = build_tree(_embedding_matrix(shard), layout.leaf_size)
            ordered = shard.take(order).append_column("place", [np.arange(len(order))])
            return ordered.append_column("radius", [radii])

        with Scratch(vectors.sparkSession) as scratch:
            valid = scratch.stage(_filter_valid_vectors(vectors))
            shard_counts = scratch.stage(
                _compute_partition_counts(
                    valid, layout.shard_values, layout.min_shards, "shards"
                )
            )
            sharded = valid.join(shard_counts, "dimension").select(
                *valid.columns, F.pmod(F.xxhash64("vec_id"), "shards").alias("shard")
            )
            schema = (
                f"{sharded.schema.toNullable().toDDL()}, place bigint, radius double"
            )
            entries = sharded.groupBy("dimension", "shard").applyInArrow(
                build_shard_tree, schema
            )
            return cls(stage(entries), layout)

    def search(
        self, queries: DataFrame, k: int, factor: float = 1.0, exclude_self: bool = True
    ) -> DataFrame:
        """Return each query's top ``k`` hits by inner product: ``query_id, rank, vec_id, score``.

        Queries have the same schema and validation rules as the indexed rows. A ``factor`` of 1 is
        exact search; larger values prune subtrees more aggressively. Scores are exact, in double
        precision, and ties go to the smaller id. ``exclude_self`` omits hits with the query's id.
        """
        if k < 1 or factor < 1:
            raise ValueError("k and factor must be at least 1")
        leaf_size = self.layout.leaf_size

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(shard):
                shard = shard.sort_by("place")
                ids = np.asarray(shard["vec_id"])
                radii = np.asarray(shard["radius"])
                tree = TreeSearch(ids, _embedding_matrix(shard), radii, leaf_size)
                for row_slice in iter_row_slices(len(block), leaf_size + k):
                    query_ids = np.asarray(block[row_slice]["vec_id"])
                    hits.append(
                        tree.run(
                            query_ids,
                            _embedding_matrix(block[row_slice]),
                            k,
                            factor,
                            exclude_self,
                        )
                    )
            return pa.table(
                list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
            )

        def explode_range(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        valid_queries = stage(_filter_valid_vectors(queries))
        shard_counts = self.entries.groupBy("dimension").agg(
            (F.max("shard") + 1).alias("shards")
        )
        grid = stage(
            _compute_partition_counts(
                valid_queries, self.layout.shard_values, 1, "blocks"
            ).join(shard_counts, "dimension")
        )
        trees = self.entries.join(grid, "dimension").withColumn(
            "block", explode_range("blocks")
        )
        blocks = valid_queries.join(grid, "dimension").withColumn(
            "shard", explode_range("shards")
        )
        blocks = blocks.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        keys = ["dimension", "shard", "block"]
        trees, blocks = (
            df.drop("shards", "blocks").groupBy(*keys) for df in (trees, blocks)
        )
        hits = trees.cogroup(blocks).applyInArrow(search_tile, _HITS_SCHEMA)
        ranked = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, factor: float) -> float:
        """Return recall@k for ``factor`` against exact search, or 1 if there are no exact hits."""
        approximate = self.search(queries, k, factor).withColumn("found", F.lit(1.0))
        exact = self.search(queries, k).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        recall_at_k = F.try_divide(F.count("found"), F.count("*"))
        return exact.agg(F.coalesce(recall_at_k, F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduped = by_id.agg(F.min("embedding").alias("embedding"))
    return deduped.withColumn("dimension", F.size("embedding"))


def _compute_partition_counts(
    vectors: DataFrame, target_size: int, min_partitions: int, output_col: str
) -> DataFrame:
    """Return the number of partitions of about ``target_size`` floats needed for each dimension."""
    n_partitions = F.ceil(F.count("*") * F.col("dimension") / target_size)
    return vectors.groupBy("dimension").agg(
        F.greatest(n_partitions, F.lit(min_partitions)).alias(output_col)
    )


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["embedding"]).astype(np.float64)
