"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.operators.skew import unique_column_name

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757

_BLOCKS_PER_PARTITION = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard. Adding a shard moves only its even share of the keys."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        state = state * _MULTIPLIER + 1
        next_shard = (shard_ids[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def shard_id(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard id for the key's string value. Null is a valid key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(np.asarray(hashes), num_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within each shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, giving a deterministic
    pseudo-random order. Rows with the same key, including null, share a shard, and duplicate rows
    get consecutive slots. To avoid sorting a whole shard in one task, it is split into hash ranges
    whose row counts determine the slot offsets. Pass ``tie_breakers`` for skewed keys so that
    their rows are also distributed across ranges.
    """
    order_col, block_col, offset_col = (
        unique_column_name(df, prefix) for prefix in ("_order", "_block", "_before")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(
        1, _BLOCKS_PER_PARTITION * num_partitions // num_shards
    ).bit_length()
    sort_hash = F.xxhash64(F.lit("slot"), F.col(key).cast("string"), *tie_breakers)
    bucketed_df = df.withColumns(
        {
            order_col: F.struct(sort_hash, key, *tie_breakers),
            block_col: F.struct(
                shard_id(key, num_shards).alias("shard"),
                F.shiftright(sort_hash, 64 - range_bits).alias("range"),
            ),
        }
    )
    running_total = F.sum("count").over(
        Window.partitionBy(f"{block_col}.shard").orderBy(f"{block_col}.range")
    )
    offsets_df = (
        bucketed_df.groupBy(block_col)
        .count()
        .select(block_col, (running_total - F.col("count")).alias(offset_col))
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(Window.partitionBy(block_col).orderBy(order_col))
        - 1
    )
    output_columns = {"shard": F.col(block_col)["shard"], "slot": slot}
    return (
        bucketed_df.join(offsets_df, block_col)
        .withColumns(output_columns)
        .drop(order_col, block_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by ``shard``.

    A large shard spans multiple files; reading them in filename order yields rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
