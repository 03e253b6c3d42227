"""Test the plan properties that matter at scale: few shuffles, scan pruning and limit pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from passagework.formats.pdf_lines import Line
from passagework.models.embedding import HashingModel
from passagework.operators import chunking, history, layout
from passagework.queries import answers, documents, log, search
from passagework.sources.tables import read_table
from tests.support import make_dummy_files, get_physical_plan, collect_sorted_tuples


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?!RoundRobin)", plan))


def test_file_ingestion_does_not_shuffle(spark, sample_dir):
    body_text_df = chunking.extract_body_text(
        read_table(spark, sample_dir, "source_files")
    )
    chunks = chunking.add_chunk_metadata(chunking.chunk_documents(body_text_df))
    plan = get_physical_plan(HashingModel().embed(chunks, "chunk", "embeddings"))
    assert (
        count_shuffles(plan),
        plan.count("MapInArrow"),
        plan.count("ArrowEvalPython"),
    ) == (0, 1, 2)


@pytest.mark.parametrize(
    "query", [log.latest_per_id, search.knn_exact, search.search_text_corpus]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert count_shuffles(plan) == 1 and re.search(r"WindowGroupLimit .*Partial", plan)


def test_label_filter_is_pushed_down_and_split_udf_runs_once(spark, sample_dir):
    plan = get_physical_plan(documents.chunk_text(spark, sample_dir))
    assert "EqualTo(label,text)" in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("query", [documents.chunk_ids, log.chunk_versions])
def test_detail_rows_and_aggregates_share_one_scan(spark, sample_dir, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    plan = get_physical_plan(query(session, sample_dir))
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1


def test_bulk_search_prunes_text_column_and_avoids_cross_join(spark, sample_dir):
    plan = get_physical_plan(search.knn_bulk_exact(spark, sample_dir))
    assert not re.search("chunk#|CartesianProduct|NestedLoop", plan)


def test_answer_lines_are_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(answers.hit_distance_quantiles(spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_windows_partitioned_by_source_use_daily_granularity(spark, sample_dir):
    fragments = history.aggregate_run_fragments(
        read_table(spark, sample_dir, "chunk_log")
    )
    plan = get_physical_plan(history.merge_run_fragments(fragments))
    window_keys = re.findall(r"windowspecdefinition\(source#\d+, (\w+)", plan)
    assert set(window_keys) == {"day"}


def test_layout_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(layout, "BYTES_PER_TASK", 40_000, raising=False)
    readers = {"pdf": lambda _: [Line(1, 50, 400, 9, "sun " * 200)]}
    for num_files in (200, 1000):
        items = layout.parse_layout_items(
            make_dummy_files(spark, num_files, 1), readers
        )
        (partition_sizes,) = zip(
            *collect_sorted_tuples(
                items.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        assert sum(partition_sizes) == num_files and max(partition_sizes) < 80
