"""Test the raw-file jobs against reference SQL run on independently parsed input."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from passagework import schemas
from passagework.formats import plain
from passagework.functions.splitting import Splitter
from passagework.models.embedding import HashingModel
from passagework.operators.records import METADATA_FIELDS
from passagework.plans import ingest
from passagework.plans.refresh import RefreshCounts, refresh
from passagework.plans.run import RunReport, run
from passagework.queries import (
    documents,
    embeddings_sql,
    index_sql,
    runs,
    search_sql,
    streams,
)
from passagework.sources.collection import Collection
from passagework.sources.lines import create_questions_df
from passagework.sources.scratch import Scratch
from passagework.sources.stored import StoredTable
from tests import plain_reading
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    collect_dicts,
    inject_write_failures,
    create_df,
    capture_spark_events,
    record,
    count_rows_read,
    run_sql,
    make_result_fixture,
    list_data_files,
    read_stored_lines,
    table,
    collect_sorted_tuples,
)


def overwrite_table(directory, name: str, rows: list[dict]) -> None:
    path = directory / f"{name}.parquet"
    nested_rows = [
        {"metadata": {key: row.get(key) for key in METADATA_FIELDS}} | row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(nested_rows, pq.read_schema(path)), path)


@pytest.fixture
def records(data_dir, tmp_path) -> list[dict]:
    """Return the expected records for the raw files, leaving table copies in ``tmp_path``."""
    for name in (
        "text_items",
        "token_vectors",
        "chunk_log",
        "vector_index",
        "questions",
    ):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    overwrite_table(tmp_path, "text_items", plain_reading.items(data_dir))
    return collect_dicts(run_sql(tmp_path, embeddings_sql.ITEM_RECORDS))


@pytest.fixture
def after_run(records, tmp_path):
    """Return a directory containing the expected log and index after a full run."""
    overwrite_table(tmp_path, "chunk_log", table(tmp_path, "chunk_log") + records)
    overwrite_table(
        tmp_path,
        "vector_index",
        collect_dicts(run_sql(tmp_path, index_sql.REFRESHED_INDEX)),
    )
    return tmp_path


@make_result_fixture(runs.ingest_files)
def test_ingest_files_matches_reference(result, records):
    assert_same_rows(result, records)


@make_result_fixture(streams.stream_ingest_files)
def test_stream_ingest_files_matches_reference(result, data_dir, records):
    modified_at_by_path = {
        file["path"]: file["modified_at"] for file in table(data_dir, "source_files")
    }
    for row in records:
        modified_at = modified_at_by_path[row.pop("path")]
        row.update(
            processed_at=modified_at, processed_dt=modified_at.date().isoformat()
        )
    assert_same_rows(result, records)


def test_ingest_pages_chunks_body_text(spark, sample_dir):
    expected = defaultdict(list)
    for page, _, label, text in collect_sorted_tuples(
        documents.extract_page_items(spark, sample_dir)
    ):
        expected[f"page_{page}.html"] += Splitter().split(text) * (label == "text")
    assert collect_sorted_tuples(
        runs.ingest_pages(spark, sample_dir), "source", "chunk_index", "chunk"
    ) == sorted(
        (source, *chunk)
        for source, chunks in expected.items()
        for chunk in enumerate(chunks)
    )


def test_predicted_labels_add_complete_unlabelled_items_in_order(spark, sample_dir):
    chunks_by_path = defaultdict(list)
    match_counts = Counter()
    records_df = runs.ingest_with_guessed_labels(spark, sample_dir)
    for path, chunk_index, chunk in collect_sorted_tuples(
        records_df, "path", "chunk_index", "chunk"
    ):
        assert chunk_index == len(chunks_by_path[path])
        chunks_by_path[path].append(chunk)
    items = {
        (row["path"], row["item_index"]): row for row in table(sample_dir, "text_items")
    }
    for (path, _), item in sorted(items.items()):
        chunks = Splitter().split((item["text"] or "").strip())
        if item["label"] in ("text", None) and chunks:
            is_prefix = chunks_by_path[path][: len(chunks)] == chunks
            match_counts[item["label"], is_prefix] += 1
            del chunks_by_path[path][: len(chunks) * is_prefix]
    assert not any(chunks_by_path.values())
    assert set(match_counts) == {("text", True), (None, True), (None, False)}


@make_result_fixture(runs.ingest_changed_files)
def test_ingest_changed_files_reports_state_per_file(result, data_dir, records):
    loads = run_sql(
        data_dir, "SELECT metadata.source, max(processed_at) FROM chunk_log GROUP BY 1"
    )
    last_load_by_source = dict(row.values() for row in collect_dicts(loads))
    chunk_counts = Counter(row["path"] for row in records)
    expected = []
    for file in table(data_dir, "source_files"):
        last_load = last_load_by_source.get(file["path"].split("/")[-1])
        state = (
            "new"
            if not last_load
            else "modified" if file["modified_at"] > last_load else "unchanged"
        )
        expected.append(
            (
                file["path"],
                state,
                last_load,
                chunk_counts[file["path"]] * (state != "unchanged"),
            )
        )
    assert collect_sorted_tuples(result) == sorted(expected)


@make_result_fixture(runs.ingest_requested_files)
def test_ingest_requested_files_reports_status_per_request(result, data_dir, records):
    chunk_counts = Counter(row["path"] for row in records)
    expected = set()
    statuses = (
        {"": "no_path"}
        | plain_reading.get_rejected_files(data_dir)
        | dict.fromkeys(chunk_counts, "loaded")
    )
    for request in table(data_dir, "ingest_requests"):
        path = (request["input_path"] or "").replace("s3a://", "s3://")
        status = statuses.get(path, "not_found")
        day = request["requested_at"].date().isoformat() if status == "loaded" else None
        expected.add(
            (request["run_id"], request["input_path"], status, chunk_counts[path], day)
        )
    assert collect_sorted_tuples(result) == sorted(expected)


@make_result_fixture(runs.full_run)
def test_full_run_matches_reference(result, after_run):
    expected_sql = f"""
        SELECT query_id, query, rank, id, text, distance AS similarity
        FROM ({search_sql.NEAREST_PASSAGES}) JOIN questions USING (query_id)
    """
    assert_same_rows(result, run_sql(after_run, expected_sql))


@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
@make_result_fixture(runs.full_run_restart)
def test_full_run_matches_reference_after_two_restarts(result, after_run):
    expected_sql = """
        SELECT id, count(logged) AS log_rows,
               count(*) FILTER (processed_dt = '2025-04-01') AS run_rows,
               count(indexed) > 0 AS in_index, min(chunk) AS chunk
        FROM (SELECT id, processed_dt, 1 AS logged FROM chunk_log WHERE id IS NOT NULL)
        FULL JOIN (SELECT id, chunk, 1 AS indexed FROM vector_index) USING (id) GROUP BY id
    """
    assert_same_rows(result, run_sql(after_run, expected_sql))


@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
@make_result_fixture(runs.full_run_repeated)
def test_rerun_appends_to_log_without_duplicating_outputs(result, data_dir, records):
    num_records = len(records)
    num_ids = len({row["id"] for row in records})
    num_questions = len(table(data_dir, "questions"))
    assert collect_sorted_tuples(result) == [
        (
            n,
            num_records,
            n * num_records,
            num_ids,
            num_ids,
            num_ids,
            num_ids,
            num_questions,
        )
        for n in (1, 2)
    ]


@pytest.fixture
def files(spark):
    contents = {"a.txt": b"sun\nmoon", "b.txt": b"rain", "blank.txt": b" "}
    return create_df(
        schemas.FILES,
        [(f"s3://b/{name}", NOON, text) for name, text in contents.items()],
    )


@pytest.fixture
def start(spark, files, collection):
    return partial(
        run, files, create_questions_df(spark, ["sun"]), collection.locations, k=1
    )


@pytest.mark.parametrize("step", ["log", "snapshot", "index", "answers"])
def test_run_resumes_after_write_failure(collection, settings, start, step):
    with inject_write_failures(getattr(collection, step)), pytest.raises(OSError):
        start(settings, NOON)
    assert not getattr(collection, step).exists()
    start(settings, NOON)
    assert [stored_table.read().count() for stored_table in collection.tables()] == [
        3,
        3,
        3,
        1,
        1,
        0,
    ]
    assert (
        json.loads(*read_stored_lines(collection.answers))["results"][0]["text"]
        == "sun"
    )

    files_before = list(map(list_data_files, collection.tables()))
    assert start(settings, NOON) == RunReport()
    assert list(map(list_data_files, collection.tables())) == files_before


def test_run_succeeds_after_task_retries(collection, settings, start):
    def fail_on_first_attempt(content):
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError
        return plain.read_items(content)

    report = start(
        replace(settings, parsers={"txt": fail_on_first_attempt}), stop_after="index"
    )
    assert report == RunReport(3, RefreshCounts(upserted=3, rejected=0, total=3))


def test_run_splits_each_text_once(settings, start, tmp_path):
    call_log = tmp_path / "split.txt"

    class SpySplitter(Splitter):
        def split(self, text):
            with call_log.open("a") as file:
                file.write(f"{text}\n")
            return super().split(text)

    assert start(
        replace(settings, splitter=SpySplitter()), stop_after="log"
    ) == RunReport(3)
    assert sorted(call_log.read_text().split()) == ["moon", "rain", "sun"]


def test_resumed_run_computes_counts_in_single_scan(
    spark, collection, settings, start, tmp_path
):
    num_records = 300
    collection.log.append(
        create_df(schemas.LOG, [record(number=n) for n in range(num_records)])
    )
    start(settings, NOON, stop_after="log")
    resume = partial(start, settings, NOON, stop_after="index")
    events = capture_spark_events(spark, tmp_path / "events", resume)
    allowed_scans = ["log", "counts", "snapshot", "filter", "entries", "total"]
    assert 0 < count_rows_read(events) // num_records <= len(allowed_scans)


def test_run_counts_handle_duplicates_nulls_and_invalid_dates(
    collection, settings, start
):
    invalid_dates = [None, "", "2025-02-30", "2025-3-14", "2025-03-13 ", "2999-01-01"]
    misdated_records = [
        record(number=n, chunk=None, processed_dt=day)
        for n, day in enumerate(invalid_dates)
    ]
    rejected_records = [record(id=None), record("c.pdf", vector=None, time=at(days=2))]
    collection.log.append(
        create_df(schemas.LOG, (misdated_records + rejected_records) * 2)
    )
    report = start(settings, at(days=1), stop_after="index")
    assert report == RunReport(3, RefreshCounts(upserted=9, rejected=2, total=9))
    assert collection.index.notes()["newest_day"] == "2025-03-11"

    refresh(collection.log.read(), collection, time=at(days=999))
    assert collection.index.notes()["newest_day"] == "2025-03-12"
    assert refresh(create_df(schemas.LOG, []), collection) == RefreshCounts(
        0, 0, total=9
    )
    assert collection.index.notes()["newest_day"] == ""


def test_strict_run_logs_nothing_when_file_is_rejected(collection, settings, start):
    with pytest.raises(ingest.RejectedDocumentsError):
        start(replace(settings, strict=True), NOON)
    assert not collection.log.exists()
    assert collect_sorted_tuples(collection.rejected_files.read()) == [
        ("s3://b/blank.txt", "no_chunks", NOON)
    ]


def test_model_dimension_mismatch_fails_before_log_write(collection, start):
    collection.index.replace(create_df(schemas.INDEX, []))
    with pytest.raises(ValueError, match="dimension"):
        start(ingest.IngestSettings(HashingModel(3)))
    assert not collection.log.exists()


def test_unchanged_files_are_not_parsed(spark, files, collection, settings):
    def fail_on_unchanged_file(content):
        if b"sun" in content:
            raise MemoryError
        return plain.read_items(content)

    collection.log.append(
        create_df(schemas.LOG, [record("a.txt"), record("b.txt", time=at(days=-1))])
    )
    patched_settings = replace(settings, parsers={"txt": fail_on_unchanged_file})
    report = ingest.load_changed_files(
        files, collection, patched_settings, Scratch(spark), at(days=1)
    )
    assert collect_sorted_tuples(report, "state", "chunks") == [
        ("modified", 1),
        ("new", 0),
        ("unchanged", 0),
    ]
    assert collection.log.read().count() == 3


def test_file_is_logged_once_per_request(spark, files, collection, settings, tmp_path):
    request_rows = [
        (1, NOON, "s3://b/b.txt"),
        (2, at(days=1), "s3a://b/b.txt"),
        (3, NOON, "b.txt"),
    ]
    requests_df = create_df(
        "run_id bigint, requested_at timestamp, input_path string", request_rows * 2
    )
    failures_table = StoredTable(spark, str(tmp_path / "failed"))
    ingest.load_requested_files(
        requests_df, files, collection, failures_table, settings, Scratch(spark)
    )
    assert collect_sorted_tuples(
        collection.log.read(), "id", "processed_at", "processed_dt"
    ) == [
        ("b.txt_chunk_0", NOON, "2025-03-10"),
        ("b.txt_chunk_0", at(days=1), "2025-03-11"),
    ]
    assert collect_sorted_tuples(failures_table.read(), "run_id", "status") == [
        (3, "not_found")
    ]


def test_parsed_documents_without_chunks_are_stored_as_rejects(
    spark, collection, settings
):
    items_df = create_df(
        schemas.ITEMS, [("a", None, 0, "text", "sun"), ("b", None, 0, "title", "moon")]
    )
    ingest.load_items(items_df, collection, settings, Scratch(spark), NOON)
    assert collect_sorted_tuples(collection.log.read(), "id") == [("a_chunk_0",)]
    assert collect_sorted_tuples(collection.rejected_files.read()) == [
        ("b", "no_chunks", NOON)
    ]


def test_file_selection_broadcasts_to_avoid_shuffling_content(
    spark, files, collection, settings, tmp_path
):
    plans = []

    class SpyScratch(Scratch):
        def stage(self, df):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return super().stage(df)

    requests_df = create_df(
        "run_id bigint, requested_at timestamp, input_path string", [(1, NOON, "a")]
    )
    failures_table = StoredTable(spark, str(tmp_path / "failed"))
    ingest.load_requested_files(
        requests_df, files, collection, failures_table, settings, SpyScratch(spark)
    )
    ingest.load_changed_files(files, collection, settings, SpyScratch(spark))
    parser_input_plans = [
        plan.partition("MapInArrow")[2] for plan in plans if "MapInArrow" in plan
    ]
    joins = [
        line
        for plan in parser_input_plans
        for line in plan.splitlines()
        if " Join " in line
    ]
    assert len(joins) == 2 and all("strategy=broadcast" in join for join in joins)


def test_unchanged_files_in_directory_are_not_opened(
    spark, collection, settings, tmp_path
):
    input_dir, new_filename = tmp_path / "in [1]", "b #1 ñ%20.txt"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("far too long")
    (input_dir / new_filename).write_text("rain")
    collection.log.append(
        create_df(schemas.LOG, [record("a.txt", time=at(days=99_999))])
    )
    session = spark.newSession()
    # The unchanged file exceeds this limit, so Spark's reader fails if it opens it.
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 5)
    reopened_collection = Collection(session, collection.locations, 2)
    report = ingest.load_changed_files(
        str(input_dir), reopened_collection, settings, Scratch(session)
    )
    assert collect_sorted_tuples(report, "state", "chunks") == [
        ("new", 1),
        ("unchanged", 0),
    ]
    assert (f"{new_filename}_chunk_0", "rain") in collect_sorted_tuples(
        collection.log.read(), "id", "chunk"
    )
