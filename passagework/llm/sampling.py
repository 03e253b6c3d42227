"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.sources.scratch import Scratch


def sample_labelled_rows(
    df: DataFrame, sample_size: int, balanced: bool, scratch: Scratch
) -> DataFrame:
    """Return up to ``sample_size`` distinct, non-null ``(key, label)`` rows with a broadcast hint.

    Rows are selected by hash, so the sample is independent of partitioning and row order. A
    ``balanced`` sample takes roughly equal numbers per label, and all rows of labels with fewer.
    """
    distinct_df = scratch.stage(df.select("key", "label").dropna().distinct())
    stratum = (F.col("label") if balanced else F.lit("all")).alias("stratum")
    counts_df = scratch.stage(distinct_df.groupBy(stratum).count())
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key", "label"), 11) / 2.0**53
    expected_rank = uniform_hash * F.col("count")
    stratified_df = distinct_df.select("*", stratum).join(counts_df, "stratum")
    candidates_df = stratified_df.filter(expected_rank <= 2 * sample_size + 30)
    sample_df = candidates_df.orderBy(expected_rank, "key", "label").limit(sample_size)
    return F.broadcast(sample_df.select("key", "label"))
