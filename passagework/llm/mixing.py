"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.llm.frames import text_column, with_struct_fields
from passagework.operators.skew import unique_column_name
from passagework.sources.scratch import stage


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, in code point order with nulls last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.get(F.lit([float(weight) for weight in weights]), position % len(weights))


def compute_source_targets(
    sizes: DataFrame, weight: Column, total: float, max_rate: float
) -> DataFrame:
    """Add ``target`` and ``rate`` to a DataFrame with one ``(source, source_size)`` row per source.

    A budget of ``total`` times the combined size is allocated in proportion to weight. Each target
    is capped at ``max_rate`` times its source's size, and the excess is redistributed to the other
    sources by weight. A source with size 0, or without a positive weight, gets a target of 0.
    """
    if not (0 <= total < float("inf") and 0 < max_rate < float("inf")):
        raise ValueError(
            "total must be finite and not negative, and max_rate finite and positive"
        )
    size = F.col("source_size")
    source_weight = F.col("weight")
    weighted = sizes.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    cap = F.when(source_weight > 0, size * float(max_rate)).otherwise(0.0)
    # Water-filling: sources hit their caps in this order. Each row estimates the level assuming
    # only the preceding sources are capped. Wrong assumptions underestimate it, so take the max.
    fill_order = Window.orderBy(F.try_divide(cap, source_weight), "source")
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        preceding_rows = fill_order.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0.0))

    remaining = F.sum(size).over(all_rows) * float(total) - sum_preceding(cap)
    level = F.try_divide(
        remaining, F.sum(source_weight).over(all_rows) - sum_preceding(source_weight)
    )
    target = F.least(cap, F.max("guess").over(all_rows) * source_weight)
    targets = weighted.withColumn("guess", level).withColumn("target", target)
    rate = F.least(
        F.coalesce(F.try_divide("target", size), F.lit(0.0)), F.lit(float(max_rate))
    )
    return targets.select("source", "source_size", "target", rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    total: float = 1.0,
    max_rate: float = 4.0,
    *,
    size: Column | None = None,
    seed: int = 0,
    keep_skipped: bool = False,
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, and once more with probability ``rate % 1``.

    The per-source rate comes from ``compute_source_targets``. Adds ``size`` (in words by default),
    ``source_size``, ``target``, ``rate`` and a zero-based ``copy`` index. With ``keep_skipped``,
    a document that is not sampled appears once, with a null ``copy``.

    Sampling uses a hash of the seed, id and size, so it is deterministic across runs and retries.
    Duplicate rows get the same result and are each counted. Null sources and ids are treated as
    ordinary values. A null or empty text has size 0 and is sampled at its source's rate.
    """
    size = (
        word_count(text_column())
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    sized = documents.withColumn("size", size)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    join_key = unique_column_name(sized, "_source")
    plan_col = unique_column_name(sized, "_plan")
    plans = stage(compute_source_targets(sizes, weight, total, max_rate)).select(
        F.col("source").alias(join_key),
        F.struct("source_size", "target", "rate").alias(plan_col),
    )
    joined = sized.join(plans, F.col("source").eqNullSafe(F.col(join_key)), "left")
    with_rates = with_struct_fields(joined, F.col(plan_col)).drop(join_key, plan_col)

    row_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "size")
    has_extra_copy = F.shiftrightunsigned(row_hash, 11) / 2.0**53 < F.col(
        "rate"
    ) - F.floor("rate")
    n_copies = (F.floor("rate") + has_extra_copy.cast("int")).cast("int")
    copy_ids = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
    return with_rates.withColumn(
        "copy", (F.explode_outer if keep_skipped else F.explode)(copy_ids)
    )
