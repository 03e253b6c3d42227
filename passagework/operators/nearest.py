"""Exact nearest-neighbour joins.

``queries`` has a ``vector`` and columns that identify the query. ``entries`` has a ``vector``, a
unique ``id`` and any passthrough columns. A hit has the non-vector columns of both, a ``distance``
and, except in a radius search, a 1-based ``rank``. Mismatched vector dimensions fail the job.

``scope`` optionally names a join key on both sides, which is dropped from the hits. A query then
matches only entries with the same value. To search several scopes, give it one row per scope.

The cross join is materialized only inside a task's matrix product: each block emits its local
top hits, and a window selects the global top hits from those.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from passagework.functions.arrow import iter_groups, rebatch_by_key
from passagework.functions.slicing import release_memory
from passagework.operators.scoring import SCOPE_COLUMN, Selection, score_block
from passagework.operators.skew import top_n_per_key, get_hot_keys

MAX_BROADCAST_QUERIES = 32_768
# Maximum vector elements in a query broadcast, or on one side of a tile: 32 MB as floats.
MAX_BLOCK_VALUES = 1 << 23
MIN_TILE_ROWS = 4096
_TILES_PER_PARTITION = 2
# A patch is a square of adjacent tiles, with this many along each side.
_PATCH_SIDE = 2
_INITIAL_SAMPLE_ROWS = 1024
# Target queries per entry in a tile. Above this ratio, a pack is replicated to more tiles.
_QUERIES_PER_ENTRY = 2
_MAX_CONCURRENT_QUERY_BATCHES = 2

_TILE_KEYS = [SCOPE_COLUMN, "_query_block", "_entry_block"]


def knn_join(
    queries: DataFrame,
    entries: DataFrame,
    selection: Selection = Selection(),
    scope: str | None = None,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the hits for each query, optimized for a small query set.

    Up to ``max_broadcast`` queries are broadcast, so entries are scanned once and never shuffled.
    With more queries, or too many vector elements, this falls back to the equivalent tiled join.
    """
    scoped_queries = _with_scope(queries, scope)
    scoped_entries = _with_scope(entries, scope)
    query_table = _collect_if_small(scoped_queries, max_broadcast)
    if query_table is None:
        return knn_join_tiled(queries, entries, selection, scope)
    if not query_table.num_rows:
        scoped_entries = scoped_entries.limit(0)
    broadcast_queries = entries.sparkSession.sparkContext.broadcast(
        query_table.combine_chunks()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from score_block(broadcast_queries.value, pa.table(batch), selection)

    return _merge_block_hits(
        scoped_entries.mapInArrow(
            score_batches, _hit_schema(scoped_queries, scoped_entries)
        ),
        scoped_queries,
        selection,
    )


def knn_join_tiled(
    queries: DataFrame,
    entries: DataFrame,
    selection: Selection = Selection(),
    scope: str | None = None,
    tile_rows: int = MIN_TILE_ROWS,
) -> DataFrame:
    """Return the hits for each query when both sides may be large.

    Each side of a scope is split into blocks, and each pair of blocks is an independently scored
    tile. A row is shuffled once per block of the other side or, without a ``scope``, once per two
    blocks. To limit replication, blocks grow from ``tile_rows`` rows to the largest size that
    keeps the cluster busy and fits a tile in memory.
    """
    scoped_queries = _with_scope(queries, scope)
    scoped_entries = _with_scope(entries, scope)
    query_columns = scoped_queries.columns
    entry_columns = scoped_entries.columns

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_ids in rebatch_by_key(batches, _TILE_KEYS):
            tiles = rows.drop_columns(SCOPE_COLUMN).append_column(
                SCOPE_COLUMN, pa.array(tile_ids)
            )
            query_rows = tiles.select(query_columns).filter(tiles["_is_query"])
            entry_rows = tiles.select(entry_columns).filter(
                pc.invert(tiles["_is_query"])
            )
            yield from score_block(query_rows, entry_rows, selection)

    block_counts = _square_tile_block_counts(queries.sparkSession, tile_rows)
    replicated = _replicate_to_tiles(
        _union_queries_and_entries(scoped_queries, scoped_entries),
        *block_counts,
        in_patches=scope is None,
    )
    by_tile = replicated.sortWithinPartitions(*_TILE_KEYS)
    return _merge_block_hits(
        by_tile.mapInArrow(score_tiles, _hit_schema(scoped_queries, scoped_entries)),
        scoped_queries,
        selection,
    )


def knn_join_packed(
    queries: DataFrame,
    entries: DataFrame,
    selection: Selection,
    scope: str,
    pack_ids: Iterable[int],
) -> DataFrame:
    """Return the hits for each query, where its ``scope`` is an array of scopes to search.

    Scopes are numbered from 0, and ``pack_ids`` maps each to a pack (a group of scopes). A query
    is shuffled once per pack it needs, however many of the pack's scopes it searches, and gets one
    set of hits per pack. A task buffers a block of a pack's entries and streams the queries.
    """
    scoped_queries = _with_scope(queries, scope)
    scoped_entries = _with_scope(entries, scope)
    query_side = scoped_queries.withColumnRenamed(SCOPE_COLUMN, "_seen")
    entry_side = scoped_entries.withColumnRenamed(SCOPE_COLUMN, "_own")
    query_columns = query_side.columns
    entry_columns = entry_side.columns
    sort_keys = [*_TILE_KEYS, "_is_query"]
    pack_lookup = F.expr(f"array({', '.join(map(str, pack_ids))})").cast("array<int>")

    def get_pack_id(scope_id: Column) -> Column:
        return F.get(pack_lookup, scope_id)

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tile = entry_block = None
        for (*tile, is_query), group_batches in iter_groups(batches, sort_keys):
            if not is_query:
                entry_block = pa.Table.from_batches(group_batches).select(entry_columns)
                buffered_tile = tile
                entry_block = entry_block.rename_columns({"_own": SCOPE_COLUMN})
            elif tile == buffered_tile:
                for query_batches in batched(
                    group_batches, _MAX_CONCURRENT_QUERY_BATCHES
                ):
                    query_block = pa.Table.from_batches(query_batches).select(
                        query_columns
                    )
                    yield from score_block(
                        query_block.rename_columns({"_seen": SCOPE_COLUMN}),
                        entry_block,
                        selection,
                    )
            release_memory()

    queries_by_pack = query_side.withColumn(
        SCOPE_COLUMN, F.explode(F.array_distinct(F.transform("_seen", get_pack_id)))
    )
    scopes_in_pack = F.filter(
        "_seen", lambda scope_id: get_pack_id(scope_id) == F.col(SCOPE_COLUMN)
    )
    combined = _union_queries_and_entries(
        queries_by_pack.withColumn("_seen", scopes_in_pack),
        entry_side.withColumn(SCOPE_COLUMN, get_pack_id(F.col("_own"))),
    )
    by_tile = _replicate_to_tiles(combined, *_pack_block_counts()).sortWithinPartitions(
        *sort_keys
    )
    return _merge_block_hits(
        by_tile.mapInArrow(score_tiles, _hit_schema(scoped_queries, scoped_entries)),
        scoped_queries,
        selection,
    )


def _collect_if_small(queries: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the queries, or return None if too large. A sample gives the vector dimension."""
    table = queries.limit(min(max_rows, _INITIAL_SAMPLE_ROWS) + 1).toArrow()
    max_dimension = pc.max(pc.list_value_length(table["vector"])).as_py() or 1
    max_rows = min(max_rows, MAX_BLOCK_VALUES // max_dimension)
    if _INITIAL_SAMPLE_ROWS < len(table) <= max_rows:
        table = queries.limit(max_rows + 1).toArrow()
    return table if len(table) <= max_rows else None


def _with_scope(df: DataFrame, scope: str | None) -> DataFrame:
    if scope is None:
        return df.withColumn(SCOPE_COLUMN, F.lit(0))
    return df.filter(F.col(scope).isNotNull()).withColumnRenamed(scope, SCOPE_COLUMN)


def _union_queries_and_entries(queries: DataFrame, entries: DataFrame) -> DataFrame:
    def tag_side(df: DataFrame, is_query: bool, key_columns: list[str]) -> DataFrame:
        return df.withColumns(
            {"_is_query": F.lit(is_query), "_row": F.xxhash64(*key_columns)}
        )

    return tag_side(queries, True, _passthrough_schema(queries).names).unionByName(
        tag_side(entries, False, ["id"]), allowMissingColumns=True
    )


def _square_tile_block_counts(
    spark: SparkSession, tile_rows: int
) -> tuple[Column, Column]:
    """Return the query and entry block counts that split a scope into square tiles."""
    is_query = F.col("_is_query")
    target_tiles = _TILES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    target_block_rows = F.sqrt(
        F.count_if(is_query) / target_tiles * F.count_if(~is_query)
    )

    def count_blocks(side_filter: Column) -> Column:
        blocks_by_rows = F.count_if(side_filter) / F.greatest(
            target_block_rows, F.lit(tile_rows)
        )
        return F.ceil(F.greatest(blocks_by_rows, _min_blocks_for_memory(side_filter)))

    return count_blocks(is_query), count_blocks(~is_query)


def _pack_block_counts() -> tuple[Column, Column]:
    """Return a pack's query and entry block counts. Entries are split only to fit in memory."""
    is_query = F.col("_is_query")
    entry_blocks = F.greatest(F.ceil(_min_blocks_for_memory(~is_query)), F.lit(1))
    queries_per_block = F.count_if(~is_query) / entry_blocks * _QUERIES_PER_ENTRY
    return (
        F.ceil(
            F.count_if(is_query) / F.greatest(queries_per_block, F.lit(MIN_TILE_ROWS))
        ),
        entry_blocks,
    )


def _min_blocks_for_memory(side_filter: Column) -> Column:
    return F.sum(F.when(side_filter, F.size("vector"))) / MAX_BLOCK_VALUES


def _replicate_to_tiles(
    combined: DataFrame,
    query_blocks_agg: Column,
    entry_blocks_agg: Column,
    in_patches: bool = False,
) -> DataFrame:
    """Assign each row to a block on its own side and replicate it per block of the other side.

    The two aggregates give the block count for each side of a scope. Tiles are hash-partitioned
    or, with ``in_patches`` (for a single scope), grouped into patches assigned round-robin. A row
    is then shuffled once per patch, and replicated to its tiles after the shuffle.
    """
    is_query = F.col("_is_query")
    keyed = combined.withColumn("_key", F.xxhash64(SCOPE_COLUMN))
    block_counts = keyed.groupBy("_key").agg(
        query_blocks_agg.alias("_query_blocks"), entry_blocks_agg.alias("_entry_blocks")
    )
    max_blocks = F.greatest("_query_blocks", "_entry_blocks")
    hot_scopes = get_hot_keys(block_counts.filter(max_blocks > 1), max_blocks)
    query_blocks = F.greatest("_query_blocks", F.lit(1))
    entry_blocks = F.greatest("_entry_blocks", F.lit(1))
    assigned_block = F.pmod(
        "_row", F.when(is_query, query_blocks).otherwise(entry_blocks)
    )
    with_block = keyed.join(hot_scopes, "_key", "left").withColumn(
        "_block", assigned_block
    )
    block, replica = F.col("_block"), F.col("_copy")
    last_replica = F.when(is_query, entry_blocks).otherwise(query_blocks) - 1

    def replicate(df: DataFrame, target_blocks: Column) -> DataFrame:
        return (
            df.withColumn("_copy", F.explode(target_blocks))
            .withColumn("_query_block", F.when(is_query, block).otherwise(replica))
            .withColumn("_entry_block", F.when(is_query, replica).otherwise(block))
        )

    if in_patches:
        num_partitions = int(
            combined.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        patch_row = F.floor(F.col("_query_block") / _PATCH_SIDE)
        patch_column = F.floor(F.col("_entry_block") / _PATCH_SIDE)
        patch_id = patch_row * F.ceil(entry_blocks / _PATCH_SIDE) + patch_column
        patch_replicas = replicate(
            with_block, F.sequence(F.lit(0), last_replica, F.lit(_PATCH_SIDE))
        )
        shuffled = patch_replicas.repartitionById(num_partitions, patch_id.cast("int"))
        replicated = replicate(
            shuffled,
            F.sequence(replica, F.least(replica + _PATCH_SIDE - 1, last_replica)),
        )
    else:
        replicated = replicate(
            with_block, F.sequence(F.lit(0), last_replica)
        ).repartition(*_TILE_KEYS)
    return replicated.drop(
        "_key", "_row", "_block", "_copy", "_query_blocks", "_entry_blocks"
    )


def _passthrough_schema(df: DataFrame) -> StructType:
    return StructType(
        [field for field in df.schema if field.name not in ("vector", SCOPE_COLUMN)]
    )


def _hit_schema(queries: DataFrame, entries: DataFrame) -> StructType:
    distance = StructField("distance", DoubleType())
    return StructType(
        [*_passthrough_schema(queries), *_passthrough_schema(entries), distance]
    ).toNullable()


def _merge_block_hits(
    block_hits: DataFrame, queries: DataFrame, selection: Selection
) -> DataFrame:
    """Merge per-block hits by reapplying the selection across all blocks."""
    if selection.radius is not None:
        return block_hits
    keys = _passthrough_schema(queries).names
    order_by = ["distance", "id"]
    if selection.one_per:
        block_hits = top_n_per_key(block_hits, [*keys, selection.one_per], order_by, 1)
    if selection.k_per:
        keys = [*keys, selection.k_per]
    return top_n_per_key(block_hits, keys, order_by, selection.k)
