"""Tests for late data, failures and replayed batches. Other tests run the streams on full tables."""

import json
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from passagework import schemas
from passagework.operators.records import INDEX_COLUMNS, newest_per_id
from passagework.plans.approximate import CellIndex
from passagework.sources.files import read_folder_stream
from passagework.sources.filesystem import Folder
from passagework.sources.stored import Batch, StoredTable
from passagework.streaming import loading, monitoring, searching
from passagework.streaming.batches import Progress, start_foreach_batch
from passagework.streaming.replay import replay
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    entry,
    inject_write_failures,
    create_df,
    capture_spark_events,
    record,
    count_rows_read,
    list_data_files,
    read_stored_lines,
    collect_sorted_tuples,
)


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(str(tmp_path / "progress"), available_now=True)


@pytest.fixture
def deliver(spark, tmp_path, progress):
    """Run a streaming job on new rows, then replay that batch to simulate crash recovery."""

    def deliver_twice(job, schema: str, rows: list) -> None:
        input_path = str(tmp_path / "inbox")
        create_df(schema, rows).coalesce(1).write.parquet(input_path, mode="append")
        for delete_commit in (True, False):
            queries = job(spark.readStream.schema(schema).parquet(input_path), progress)
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()
                batch_id = query.lastProgress["batchId"]
            if delete_commit:
                for commit_file in list(
                    (tmp_path / "progress").rglob(f"commits/*{batch_id}*")
                ):
                    commit_file.unlink()

    return deliver_twice


def test_file_ingestion_is_exactly_once_after_write_failure(
    spark, collection, settings, progress, tmp_path
):
    folder = tmp_path / "documents"
    folder.mkdir()

    def run_ingestion() -> None:
        files_df = read_folder_stream(spark, str(folder))
        loading.start_file_ingestion(
            files_df, progress, collection, settings
        ).awaitTermination()

    (folder / "a.txt").write_text("sun")
    (folder / "blank.txt").write_text(" ")
    with inject_write_failures(collection.log), pytest.raises(StreamingQueryException):
        run_ingestion()
    (folder / "b #1 [ñ]%20.txt").write_text("moon")
    run_ingestion()
    assert collect_sorted_tuples(collection.log.read(), "id") == [
        ("a.txt_chunk_0",),
        ("b #1 [ñ]%20.txt_chunk_0",),
    ]
    assert collect_sorted_tuples(collection.rejected_files.read(), "reason") == [
        ("no_chunks",)
    ]


def test_parquet_stream_reads_only_committed_log_appends(spark, collection, tmp_path):
    log = collection.log
    sink = StoredTable(spark, str(tmp_path / "seen"), schemas.LOG)
    records = [record("a"), record("b", time=None), record("c", time=at(days=1))]
    log.append(create_df(schemas.LOG, records[:2]))
    stream_df = spark.readStream.schema(schemas.LOG).parquet(log.location)
    query = start_foreach_batch(
        stream_df, sink.append, Progress(str(tmp_path / "progress"))
    )
    try:
        query.processAllAvailable()
        with patch.object(Folder, "move", side_effect=OSError), pytest.raises(OSError):
            log.append(create_df(schemas.LOG, records[2:]), Batch("run"))
        query.processAllAvailable()
        log.append(create_df(schemas.LOG, records[2:]), Batch("run"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(sink.read(), records)


def test_replay_delivers_each_row_exactly_once_across_restart(spark):
    rows_by_batch, job_starts = {}, []

    def start_job(stream_df, progress):
        def collect_batch(batch_df, batch):
            rows_by_batch[batch] = collect_sorted_tuples(batch_df)

        job_starts.append(progress)
        return start_foreach_batch(stream_df, collect_batch, progress)

    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    replay(spark.range(20), start_job)
    assert len(job_starts) == 2 and [batch.sequence for batch in rows_by_batch] == [
        0,
        1,
        2,
    ]
    assert sorted(sum(rows_by_batch.values(), [])) == collect_sorted_tuples(
        spark.range(20)
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_late_record_does_not_overwrite_newer_record(collection, deliver, tmp_path):
    collection.index.replace(
        create_df(schemas.INDEX, [entry(name, chunk="start") for name in "ab"])
    )
    job = partial(loading.start_index_upserts, collection=collection)
    deliver(job, schemas.LOG, [record("a", chunk="new"), record("b", vector=None)])
    deliver(
        job,
        schemas.LOG,
        [record("a", chunk="late", time=at(days=-9)), record("c", time=None)],
    )
    chunks = collect_sorted_tuples(collection.index.read(), "metadata.source", "chunk")
    assert chunks == [("a", "new"), ("b", "start"), ("c", "text")]
    assert collect_sorted_tuples(collection.rejected_records.read(), "reason") == [
        ("bad_vector",)
    ]
    assert not (tmp_path / "progress" / "state").exists()


def test_ties_and_null_timestamps_resolve_consistently_across_batches(
    collection, deliver
):
    times = [None, NOON, at(days=1)]
    cases = [(ts1, ts2, chunk) for ts1 in times for ts2 in times for chunk in "amz"] * 9
    first = [
        record(number=n, chunk="m", time=time) for n, (time, _, _) in enumerate(cases)
    ]
    second = [
        record(number=n, chunk=chunk, time=time)
        for n, (_, time, chunk) in enumerate(cases)
    ]
    # A single-word Bloom filter lets late records through as false positives.
    with patch("passagework.operators.skew.MAX_BLOOM_WORDS", 1):
        for records in (first, second):
            job = partial(loading.start_index_upserts, collection=collection)
            deliver(job, schemas.LOG, records)
    expected_df = newest_per_id(create_df(schemas.LOG, first + second))
    assert_same_rows(collection.index.read(), expected_df.select(INDEX_COLUMNS))


def test_late_records_are_dropped_without_shuffling_their_text(collection, deliver):
    dedup_input_counts = []

    def spy_newest_per_id(df):
        dedup_input_counts.append(df.count())
        return newest_per_id(df)

    job = partial(loading.start_index_upserts, collection=collection)
    initial, late = (
        [record(number=n, time=at(days=day)) for n in range(200)] for day in (0, -1)
    )
    newer_record = record(chunk="newer", time=at(days=1))
    deliver(job, schemas.LOG, initial)
    with patch.object(loading, "newest_per_id", spy_newest_per_id):
        deliver(
            job, schemas.LOG, [newer_record, *(row | {"chunk": "late"} for row in late)]
        )
    assert 1 <= sum(dedup_input_counts) < 10
    expected_df = create_df(schemas.LOG, [newer_record, *initial[1:]])
    assert_same_rows(collection.index.read(), expected_df.select(INDEX_COLUMNS))


def test_upsert_does_not_rescan_batch_ids_for_every_step(
    spark, collection, progress, tmp_path
):
    input_path = str(tmp_path / "inbox")
    num_rows = 300

    def upsert_batch(day: int) -> None:
        records = [
            record(number=n, time=at(days=day if n else 0)) for n in range(num_rows)
        ]
        create_df(schemas.LOG, records).write.parquet(input_path, mode="append")
        stream_df = spark.readStream.schema(schemas.LOG).parquet(input_path)
        loading.start_index_upserts(stream_df, progress, collection).awaitTermination()

    upsert_batch(0)
    events = capture_spark_events(spark, tmp_path / "events", partial(upsert_batch, 1))
    # Each dataset has ``num_rows`` rows. The single tied record must not trigger extra full scans.
    max_scans = {"batch": 3, "times": 5, "changes": 7, "index": 4, "versions": 3}
    assert 0 < count_rows_read(events) // num_rows <= sum(max_scans.values())


def test_versions_table_bucket_count_can_differ_from_index(
    spark, collection, deliver, progress
):
    StoredTable(spark, f"{progress.checkpoint}/versions").note(buckets=61)
    job = partial(loading.start_index_upserts, collection=collection)
    for chunk, day in [("first", 0), ("newest", 2), ("late", 1)]:
        deliver(
            job,
            schemas.LOG,
            [record(name, chunk=chunk, time=at(days=day)) for name in "abc"],
        )
    assert collect_sorted_tuples(collection.index.read(), "chunk") == [("newest",)] * 3


def test_upsert_handles_duplicates_null_ids_and_deleted_entries(collection, deliver):
    job = partial(loading.start_index_upserts, collection=collection)
    deliver(job, schemas.LOG, [record(id=None)] * 2)
    deliver(job, schemas.LOG, [record("a", chunk=None), record("b")] * 2)
    collection.index.delete(create_df(schemas.INDEX, [entry("b")]))
    deliver(
        job, schemas.LOG, [record(name, chunk="", time=at(days=-1)) for name in "abab"]
    )
    assert collect_sorted_tuples(
        collection.index.read(), "metadata.source", "chunk"
    ) == [("a", None), ("b", "")]
    assert (
        collect_sorted_tuples(collection.rejected_records.read(), "reason")
        == [("no_id",)] * 2
    )


def test_late_record_is_counted_in_its_event_time_hour(spark, deliver, tmp_path):
    counts = StoredTable(spark, str(tmp_path / "counts"), schemas.HOURLY_LOADS)
    job = partial(monitoring.count_hourly_loads, counts=counts, dimension=2)
    deliver(job, schemas.LOG, [record(), record(time=at(days=30))])
    deliver(
        job,
        schemas.LOG,
        [record(number=1, time=at(minutes=59), vector=[]), record(time=None)],
    )
    assert collect_sorted_tuples(counts.read()) == [
        (NOON, 2, 8, 1, 1),
        (at(days=30), 1, 4, 1, 0),
    ]


def test_late_record_merges_two_runs(spark, deliver, tmp_path):
    runs = monitoring.RunTable(spark, str(tmp_path / "runs"))
    job = partial(monitoring.track_runs, runs=runs)
    deliver(
        job,
        schemas.LOG,
        [record("a"), record("a", 2, time=at(seconds=120)), record("b")],
    )
    assert runs.read().count() == 3
    deliver(job, schemas.LOG, [record("a", 1, time=at(seconds=60))])
    expected = [("a", NOON, at(seconds=120), 3, 2), ("b", NOON, NOON, 1, 0)]
    assert collect_sorted_tuples(runs.read().drop("day")) == expected


def test_multi_day_run_merges_without_rewriting_other_partitions(
    spark, deliver, tmp_path
):
    runs = monitoring.RunTable(spark, str(tmp_path / "runs"))
    job = partial(monitoring.track_runs, runs=runs)
    minutes = [-9000, *range(719), *range(720, 3000)]
    deliver(job, schemas.LOG, [record(time=at(minutes=minute)) for minute in minutes])
    earliest_file = list_data_files(runs)[0]
    deliver(
        job, schemas.LOG, [record(time=at(minutes=minute)) for minute in (719, 1440)]
    )
    assert collect_sorted_tuples(runs.read(), "started_at", "ended_at", "records")[
        1:
    ] == [(NOON, at(minutes=2999), 3001)]
    assert list_data_files(runs)[0] == earliest_file


def test_standing_query_keeps_top_k_hits_across_batches(spark, deliver, tmp_path):
    top_hits = StoredTable(spark, str(tmp_path / "best"), schemas.HITS)
    queries_df = create_df("query_id bigint, vector array<float>", [(0, [0, 0])])
    job = partial(searching.track_top_k_matches, queries=queries_df, best=top_hits, k=2)
    deliver(
        job, schemas.INDEX, [entry(id="a", vector=(2, 0)), entry(id="b", vector=(3, 0))]
    )
    deliver(
        job, schemas.INDEX, [entry(id="c", vector=(1, 0)), entry(id="d", vector=(4, 0))]
    )
    assert collect_sorted_tuples(top_hits.read(), "rank", "id", "distance") == [
        (1, "c", 1.0),
        (2, "a", 4.0),
    ]


def test_redelivered_request_is_answered_exactly_once(spark, deliver, tmp_path):
    entries = [entry("a", chunk="east"), entry("b", chunk="north", vector=(0, 1))]
    index_df = create_df(schemas.INDEX, entries)
    searcher = searching.RequestSearcher(
        index_df, CellIndex(spark, str(tmp_path / "cells"), 2), k=1
    )
    outputs = searching.RequestOutputs.under(spark, str(tmp_path / "outputs"))
    job = partial(
        searching.answer_streaming_requests, searcher=searcher, outputs=outputs
    )
    requests = [(1, NOON, "open", None, [1, 0]), (2, NOON, "flawed", None, [1])]
    deliver(job, schemas.SEARCH_REQUESTS, requests * 2)
    deliver(
        job,
        schemas.SEARCH_REQUESTS,
        [*requests, (3, at(days=-9), "scoped", "b", [1, 0])],
    )
    assert collect_sorted_tuples(outputs.hits.read(), "request_id", "text") == [
        (1, "east"),
        (3, "north"),
    ]
    answered_queries = [
        json.loads(line)["query"] for line in read_stored_lines(outputs.answers)
    ]
    assert answered_queries == ["open", "scoped"]
    assert collect_sorted_tuples(outputs.quarantine.read(), "request_id") == [(2,)]
