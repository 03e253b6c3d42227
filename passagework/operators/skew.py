"""Skew-resistant joins and windows, for data where a hot key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# These two limits bound every broadcast in this module. Hot keys are broadcast as 8-byte hashes,
# and any key outside the top MAX_BROADCAST_KEYS holds less than 1/100,000 of the rows.
MAX_BROADCAST_KEYS = 100_000
MAX_BLOOM_WORDS = 1 << 21

ROWS_PER_SALT = 4096

_KEYS_PER_BLOOM_WORD = 4
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 1 << 15


def get_hot_keys(key_sizes: DataFrame, size: Column) -> DataFrame:
    """Return the largest groups in ``key_sizes``, one row per ``_key`` hash, with a broadcast hint."""
    return F.broadcast(key_sizes.orderBy(size.desc(), "_key").limit(MAX_BROADCAST_KEYS))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
    counted: DataFrame | None = None,
    multiplies: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the join keys that are skewed in ``df``.

    Rows with a hot key are salted by a hash of the ``spread_by`` columns, which should distinguish
    them, and the matching lookup rows are replicated to each salt. Other keys are not replicated.
    Salts are deterministic, so a retried task sends each row to the same partition.
    Keys are counted in ``df``, or in ``counted``, an optional cheaper source of the same keys.

    Set ``multiplies`` for a fan-out join (many lookup rows per key) to force a sort-merge join.
    If Spark broadcast ``df`` instead, one task would produce all the output for a hot key.
    """
    key_hash = _key_hash(key)
    by_key = (df if counted is None else counted).groupBy(key_hash.alias("_key"))
    salt_counts = by_key.agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
    hot_keys = get_hot_keys(salt_counts.filter(F.col("_salts") > 1), F.col("_salts"))
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_BROADCAST_KEYS))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = side.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_count.withColumn("_salt", salt).drop("_key", "_salts")

    salted = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if multiplies:
        replicated_lookup = replicated_lookup.hint("merge")
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def bloom_prefilter(
    df: DataFrame,
    build_side: DataFrame,
    keys: list[str],
    num_words: int = MAX_BLOOM_WORDS,
) -> DataFrame:
    """Drop rows whose keys are not in ``build_side`` to avoid shuffling all of a large table.

    This only optimizes a subsequent join, and may keep false positives. The build-side keys are
    broadcast as a blocked Bloom filter, in which each sets a few bits of one 64-bit word. It has
    at most ``num_words`` rows regardless of the key count, and a false positive rate of about 1%
    at five keys per word.
    """
    return split_by_bloom_filter(df, build_side, keys, num_words)[0]


def split_by_bloom_filter(
    df: DataFrame,
    build_side: DataFrame,
    keys: list[str],
    num_words: int = MAX_BLOOM_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches, which ``bloom_prefilter`` keeps, and definite non-matches."""
    hash_column, word_column, bits_column = (
        unique_column_name(df, base_name) for base_name in ("_key", "_word", "_bits")
    )
    word_index = F.pmod(hash_column, F.lit(num_words))
    bit_positions = (
        f"int(shiftright({hash_column}, {shift}) & 63)" for shift in (40, 46, 52, 58)
    )
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    hashes = build_side.select(_key_hash(*keys).alias(hash_column))
    bloom = F.broadcast(
        hashes.groupBy(word_index.alias(word_column)).agg(
            F.bit_or(bit_mask).alias(bits_column)
        )
    )
    might_contain = (F.col(word_column) == word_index) & (
        F.col(bits_column).bitwiseAND(bit_mask) == bit_mask
    )
    keyed = df.withColumn(hash_column, _key_hash(*keys))
    return (
        keyed.join(bloom, might_contain, "left_semi").drop(hash_column),
        keyed.join(bloom, might_contain, "left_anti").drop(hash_column),
    )


def bloom_filter_num_words(num_keys: int) -> int:
    """Return the Bloom filter size, in 64-bit words, for ``num_keys`` keys."""
    return min(num_keys // _KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name not already in ``df``, compared case-insensitively."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def _key_hash(*keys: str) -> Column:
    """Hash keys as strings, so hashes match across tables with different numeric types."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def top_n_per_key(
    df: DataFrame, keys: list[str | Column], order_by: list[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``rank`` column.

    Spark applies this limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_time_ranges(
    df: DataFrame, time_column: str, measured: DataFrame | None = None
) -> DataFrame:
    """Add ``time_range``, which buckets a non-null time column into consecutive numbered ranges.

    Boundaries are quantiles of ``df``, or of a cheaper-to-read ``measured``, so each range holds a
    small share of the rows even when timestamps are skewed. This keeps window partitions small,
    both by key and range, and by key over one row per range.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES)
    micros = F.unix_micros(time_column)
    times = (df if measured is None else measured).select(micros.alias("micros"))
    boundaries = times.approxQuantile(
        "micros", [i / num_ranges for i in range(1, num_ranges)], 0.5 / num_ranges
    )
    return df.withColumn(
        "time_range", _bisect_right(micros, sorted({0, *map(int, boundaries)}))
    )


def _bisect_right(value: Column, boundaries: list[int]) -> Column:
    """Count the sorted boundaries less than or equal to ``value``, using binary search."""
    boundary_array = F.expr(f"array({', '.join(map(str, boundaries))})")
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, position + step - 1) <= value, position + step
        ).otherwise(position)

    # A non-nullable result stops joins from inferring a not-null filter that breaks exchange reuse.
    return F.coalesce(F.aggregate(steps, F.lit(0), advance), F.lit(0))


def with_previous_row(
    df: DataFrame, key: str, time_column: str, columns: list[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row; null for its first.

    The lag is computed within each time range, so only the first and last row of each range go
    through the window partitioned by key alone.
    """
    range_window = Window.partitionBy(key, "time_range").orderBy(time_column)
    previous_row = F.lag(F.struct(*columns))
    lagged = with_time_ranges(df, time_column).withColumns(
        {
            "previous": previous_row.over(range_window),
            "_last": F.lead(time_column).over(range_window).isNull(),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("_last")
    cross_range_previous = previous_row.over(
        Window.partitionBy(key).orderBy(time_column)
    )
    boundary_rows = lagged.filter(is_boundary).withColumn(
        "previous", F.coalesce("previous", cross_range_previous)
    )
    return lagged.filter(~is_boundary).union(boundary_rows).drop("time_range", "_last")
