from pathlib import Path

import pyarrow.dataset as ds
import pytest

from passagework import schemas
from passagework.plans.index_upkeep import remove_documents
from passagework.plans.log_upkeep import erase_documents
from passagework.plans.refresh import refresh
from tests.support import (
    NOON,
    at,
    inject_write_failures,
    create_df,
    record,
    list_data_files,
    collect_sorted_tuples,
)


@pytest.fixture
def notices(collection):
    """Load three documents and return withdrawal notices matching two, one of them reloaded later."""
    records = [
        record("gone.pdf", 0, "secret", at(days=-2)),
        record("gone.pdf", 1, "secret", metadata=None),
        record("gone.pdf", 2, "secret", time=None),
        record("back.pdf"),
        record("back.pdf", time=at(microseconds=1)),
        record("kept.pdf", time=at(days=-1)),
    ]
    collection.log.append(create_df(schemas.LOG, records))
    refresh(collection.log.read(), collection)
    paths = ["s3://b/gone.pdf", "gone.pdf", "x/back.pdf", "KEPT.pdf", "s3://b/", None]
    return create_df(
        "path string, withdrawn_at timestamp", [(path, NOON) for path in paths]
    )


def test_erased_document_is_purged_from_files_and_not_reindexed(collection, notices):
    log = collection.log
    snapshot = collection.snapshot
    index = collection.index
    unaffected_files = [
        file for file in list_data_files(log) if "03-09" in file.parent.name
    ]
    assert collect_sorted_tuples(
        erase_documents(log, snapshot, notices).drop("withdrawn_at")
    ) == [
        ("KEPT.pdf", 0, 0, 0),
        ("back.pdf", 1, 1, 1),
        ("gone.pdf", 3, 0, 0),
    ]
    log_files = list_data_files(log)
    assert unaffected_files[0] in log_files
    assert ds.dataset(log_files).to_table()["chunk"].to_pylist() == ["text"] * 2
    snapshot_files = Path(snapshot.location.removeprefix("file:")).parent.rglob(
        "*.json"
    )
    assert not any("secret" in file.read_text() for file in snapshot_files)

    assert remove_documents(index, log.read(), notices)[1:] == (3, 2)
    assert refresh(log.read(), collection).total == 2
    assert remove_documents(index, log.read(), notices)[1:] == (0, 2)
    assert (
        collect_sorted_tuples(erase_documents(log, snapshot, notices), "erased_rows")
        == [(0,)] * 3
    )
    assert list_data_files(log) == log_files


def test_failed_erasure_preserves_all_records(collection, notices):
    with inject_write_failures(collection.log), pytest.raises(OSError):
        erase_documents(collection.log, collection.snapshot, notices)
    assert collection.log.read().count() == 6
