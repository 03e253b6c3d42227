"""Compare sketch estimates with exact counts, including on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from passagework.operators.answers import find_frequent_passages
from passagework.operators.load_reports import estimate_distinct
from passagework.queries import answers, answers_sql, log
from tests.support import collect_dicts, run_sql, table, collect_sorted_tuples


def test_log_distinct_estimates_match_exact_counts(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in table(data_dir, "chunk_log"):
        values = row["id"], (row["metadata"] or {}).get("source"), row["chunk"]
        if processed_at := row["processed_at"]:
            for period in (f"{processed_at:%Y-%m-%d}", f"{processed_at:%Y-%m}", "all"):
                rows_by_period[period].append(values)
    assert collect_sorted_tuples(log.log_distinct_approx(spark, data_dir)) == sorted(
        (period, len(rows), *(len(set(column) - {None}) for column in zip(*rows)))
        for period, rows in rows_by_period.items()
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(120_000).select(
        F.col("id").cast("string"),
        F.struct((F.col("id") % 30_001).cast("string").alias("source")).alias(
            "metadata"
        ),
        F.lit(None).cast("string").alias("chunk"),
        F.timestamp_seconds(F.col("id")).alias("processed_at"),
    )
    estimates = collect_sorted_tuples(estimate_distinct(df).drop("records"))
    assert estimates[-1][1:] == pytest.approx((120_000, 30_001, 0), rel=0.05)
    assert (
        collect_sorted_tuples(
            estimate_distinct(df.union(df).repartition(7)).drop("records")
        )
        == estimates
    )


def test_distance_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_dicts(
        run_sql(data_dir, f"{answers_sql.PAST_RESULTS} ORDER BY similarity")
    ):
        if row["similarity"] is not None:
            groups[f"{row['processed_at']:%Y-%m}", row["rank"]].append(
                row["similarity"]
            )
    rows = collect_sorted_tuples(answers.hit_distance_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for month, rank, hits, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            distances = groups[month, rank]
            positions = range(
                bisect_left(distances, estimate) + 1,
                bisect_right(distances, estimate) + 1,
            )
            assert (
                min(abs(position - probability * hits) for position in positions)
                <= 0.01 * hits + 1
            )


def assert_heavy_hitters(rows: list[tuple], counts: Counter) -> None:
    total = counts.total()
    frequent_texts = {text for text, count in counts.items() if count >= 0.002 * total}
    assert frequent_texts <= {text for text, _, _ in rows}
    for text, hits, total_hits in rows:
        assert total_hits == total and counts[text] >= 0.001 * total
        assert abs(hits - counts[text]) <= 0.001 * total


def test_finds_frequent_passages_in_answer_history(spark, data_dir):
    texts = run_sql(data_dir, answers_sql.PAST_RESULTS)["text"].drop_null().to_pylist()
    assert_heavy_hitters(
        collect_sorted_tuples(answers.frequent_passages_approx(spark, data_dir)),
        Counter(texts),
    )


def test_finds_frequent_passages_in_long_tailed_data(spark):
    id_col = F.col("id")
    text_col = F.when(id_col % 4 == 0, -F.floor(F.sqrt(id_col) / 3)).otherwise(id_col)
    results_df = spark.range(200_000).select(text_col.cast("string").alias("text"))
    counts = Counter(results_df.toArrow()["text"].to_pylist())
    assert_heavy_hitters(
        collect_sorted_tuples(find_frequent_passages(results_df, lanes=1)), counts
    )
