import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from passagework import schemas
from passagework.operators import history
from passagework.operators.index_reports import find_mismatches
from passagework.operators.records import newest_per_id
from passagework.plans import index_upkeep, log_upkeep
from passagework.plans.refresh import (
    RefreshCounts,
    rebuild_index,
    refresh,
    refresh_incremental,
)
from passagework.sources.lines import read_lines
from passagework.sources.stored import StoredTable
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    collect_dicts,
    entry,
    create_df,
    record,
    list_data_files,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def create_log_df(*records: dict):
    return create_df(schemas.LOG, list(records))


def test_ties_between_records_are_broken_field_by_field():
    vectors = [
        [],
        [-math.inf],
        [1],
        [1, 9],
        [math.inf, 9],
        [math.nan, 5],
        [None, 1],
        None,
    ]
    ranked_rows = [
        record(time=at(microseconds=1), chunk=None),
        record(chunk="a", processed_dt="2025-03-09"),
        *(record(chunk="a", vector=vector) for vector in vectors),
        record(chunk="a", metadata=None),
        record(chunk="\uffff"),
        record(chunk="😀"),
        record(chunk=None),
        record(time=None, chunk=""),
    ]
    candidates = [
        row | {"id": str(n)} for n in range(len(ranked_rows)) for row in ranked_rows[n:]
    ]
    expected = [row | {"id": str(n)} for n, row in enumerate(ranked_rows)]
    assert_same_rows(newest_per_id(create_log_df(*candidates[::-1])), expected)


def test_refresh_upserts_idempotently_and_preserves_other_entries(collection):
    collection.index.replace(
        create_df(schemas.INDEX, [entry(name, chunk="old") for name in "abd"])
    )
    log_df = create_log_df(
        record("b", chunk=None),
        record("c", chunk="new"),
        record("d", chunk="older", time=at(days=-1)),
        record("d", chunk="flawed", vector=[1.0]),
        record(id=None),
    )
    for _ in range(2):
        assert refresh(log_df, collection) == RefreshCounts(
            upserted=2, rejected=2, total=4
        )
        chunks = collect_sorted_tuples(
            collection.index.read(), "metadata.source", "chunk"
        )
        assert chunks == [("a", "old"), ("b", None), ("c", "new"), ("d", "old")]
        assert collection.snapshot.read().count() == 4
    rejected_rows = collect_sorted_tuples(
        collection.rejected_records.read(), "id", "reason"
    )
    assert rejected_rows == [(None, "no_id"), ("d_chunk_0", "bad_vector")]
    mismatches_df = find_mismatches(collection.index.read(), log_df, dimension=2)
    assert collect_sorted_tuples(mismatches_df, "state") == [
        ("blocked",),
        ("unlogged",),
    ]


def test_incremental_refresh_resumes_from_watermark_and_skips_older_partitions(
    collection,
):
    collection.log.append(create_log_df(record("a", time=at(days=-1)), record("b")))
    collection.log.append(create_log_df(record("x", processed_dt="unknown")))
    assert refresh_incremental(collection.log.read(), collection).total == 3
    assert collection.index.notes()["newest_day"] == "2025-03-10"

    # Corrupt the oldest partition's file so that the refresh fails if it reads it.
    list_data_files(collection.log)[0].write_bytes(b"corrupt")
    collection.log.append(create_log_df(record("c", time=at(days=2))))
    assert refresh_incremental(collection.log.read(), collection) == RefreshCounts(
        3, 0, 4
    )
    assert collection.index.notes()["newest_day"] == "2025-03-12"


def test_incremental_refresh_does_not_skip_records_after_invalid_date(collection):
    bad_date_rows = [
        record(day, processed_dt=day)
        for day in ("2025-31-03", "2025-03-32", "2999-01-01")
    ]
    records = [record("a"), record("flawed", vector=[]), *bad_date_rows]
    assert refresh_incremental(create_log_df(*records), collection).total == 4
    assert (
        refresh_incremental(
            create_log_df(*records, record("b", time=at(days=1))), collection
        ).total
        == 5
    )
    assert collection.rejected_records.read().count() == 1


def test_full_refresh_sets_watermark_to_latest_valid_date_and_handles_empty_log(
    collection,
):
    assert refresh(collection.log.read(), collection) == RefreshCounts(0, 0, 0)
    assert collection.index.notes()["newest_day"] == ""
    bad_date_rows = [
        record(str(day), processed_dt=day) for day in ("2025-31-03", "2999-01-01", None)
    ]
    assert refresh(
        create_log_df(record(), *bad_date_rows), collection
    ) == RefreshCounts(4, 0, 4)
    assert collection.index.notes()["newest_day"] == "2025-03-10"
    assert rebuild_index(
        create_log_df(record()), collection, before=NOON
    ) == RefreshCounts(0, 0, 0)


def test_rebuild_rolls_back_later_loads(collection):
    log_df = create_log_df(
        record(chunk="good", time=at(microseconds=-1)), record(chunk="bad"), record("b")
    )
    refresh(log_df, collection)
    assert rebuild_index(log_df, collection, before=NOON).total == 1
    assert collect_sorted_tuples(collection.index.read(), "chunk") == [("good",)]


def test_stale_chunks_of_shortened_document_remain_until_pruned(collection):
    log_df = create_log_df(
        *(record(number=n, time=at(seconds=-61)) for n in range(3)), record(number=0)
    )
    assert refresh(log_df, collection).total == 3
    assert index_upkeep.prune(collection.index, log_df)[1:] == (2, 1)
    assert index_upkeep.prune(collection.index, log_df)[1:] == (0, 1)
    assert_same_rows(collection.index.read(), [entry()])


def test_index_is_restored_from_its_snapshot(spark, collection, tmp_path):
    log_df = create_log_df(
        record(chunk='ñ "\n\u2028', vector=(0.1, 1e-30)), record("b", metadata=None)
    )
    refresh(log_df.union(create_log_df(record("c", vector=(math.nan, 0)))), collection)
    original_rows = collect_dicts(collection.index.read())
    quarantine = StoredTable(spark, str(tmp_path / "damaged"))
    lines_df = read_lines(spark, collection.snapshot.location)
    index_upkeep.restore_index(lines_df, collection.index, quarantine)
    assert_same_rows(collection.index.read(), original_rows)
    assert quarantine.read().count() == 1


def test_validation_preserves_all_records(spark, tmp_path):
    log_df = create_log_df(
        record(), record(), record(id="other", chunk=""), record(id="other", chunk="")
    )
    valid, invalid = (
        StoredTable(spark, str(tmp_path / name)) for name in ("clean", "faulty")
    )
    log_upkeep.validate_records(log_df, valid, invalid, dimension=2)
    assert (
        collect_sorted_tuples(invalid.read(), "rules")
        == [(["no_text", "wrong_id"],)] * 2
    )
    assert_same_rows(valid.read().union(invalid.read().drop("rules")), log_df)


def test_compaction_preserves_snapshot_and_is_idempotent(collection):
    log = collection.log
    old_records = [
        record(name, time=at(days=days)) for name in "ab" for days in (-2, -1)
    ]
    log.append(
        create_log_df(
            *old_records, record("a"), record("a"), record("a", time=at(days=1))
        )
    )
    snapshot = collect_dicts(newest_per_id(log.read()))
    assert log_upkeep.compact(log, keep_from=NOON) == (3, 4)
    assert log_upkeep.compact(log, keep_from=NOON) == (3, 0)
    assert_same_rows(newest_per_id(log.read()), snapshot)
    files = Path(collection.locations.log).parent.rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 3


def test_repair_does_not_rewrite_unaffected_partitions(collection):
    log = collection.log
    log.append(
        create_log_df(
            record("a", time=at(days=-5)), record("b"), record("c", time=None)
        )
    )
    unaffected_files = {
        file for file in list_data_files(log) if "03-10" not in file.parent.name
    }
    for wrong_date in ("2025-03-11", "a/b:%41"):
        log.append(create_log_df(record("d", processed_dt=wrong_date)))
        assert (wrong_date, 1, 1, 0, 0) in collect_sorted_tuples(
            log_upkeep.repair_date_partitions(log)
        )
    files_after_repair = list_data_files(log)
    assert len(unaffected_files) == 2 and unaffected_files < set(files_after_repair)
    assert collect_sorted_tuples(log_upkeep.repair_date_partitions(log)) == [
        (None, 1, 0, 0, 1),
        ("2025-03-05", 1, 0, 0, 1),
        ("2025-03-10", 3, 0, 0, 3),
    ]
    assert list_data_files(log) == files_after_repair


def test_versions_span_time_ranges_and_reverted_text_gets_new_version():
    text_by_minute = {
        0: "a",
        10: "b",
        70: "b",
        200: "b",
        201: None,
        300: None,
        400: "a",
    }
    log_df = create_log_df(
        *(
            record(chunk=text, time=at(minutes=minute))
            for minute, text in text_by_minute.items()
        )
    )
    assert collect_sorted_tuples(history.build_text_versions(log_df).drop("id")) == [
        (1, "a", at(minutes=0), at(minutes=10), 1),
        (2, "b", at(minutes=10), at(minutes=201), 3),
        (3, None, at(minutes=201), at(minutes=400), 2),
        (4, "a", at(minutes=400), None, 1),
    ]
