"""Test published outputs by reading them as downstream jobs would."""

import json

import pytest

from passagework import schemas
from passagework.models.embedding import HashingModel
from passagework.plans.publishing import (
    ANSWERS_FILE,
    LOG_FOLDER,
    SNAPSHOT_FOLDER,
    Publication,
)
from passagework.sources.lines import create_questions_df
from tests.support import (
    assert_same_rows,
    at,
    entry,
    inject_write_failures,
    create_df,
    record,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("log_format", ["parquet", "orc", "json"])
def test_records_are_appended_to_external_log(spark, tmp_path, log_format):
    old_record = record(chunk="old")
    new_record = record(chunk="new", time=at(microseconds=1))
    log_path = str(tmp_path / LOG_FOLDER)
    snapshot_path = str(tmp_path / SNAPSHOT_FOLDER)
    create_df(schemas.LOG, [old_record]).write.save(
        log_path, log_format, partitionBy="processed_dt"
    )
    publication = Publication(spark, str(tmp_path), log_format)
    for log_record in (old_record, new_record):
        publication.publish_records(create_df(schemas.LOG, [log_record]))
    with inject_write_failures(publication.snapshot), pytest.raises(OSError):
        publication.publish_records(create_df(schemas.LOG, []))
    assert_same_rows(
        spark.read.load(log_path, log_format, schemas.LOG),
        [old_record, old_record, new_record],
    )
    assert set(spark.read.load(log_path, log_format).columns) == set(old_record)
    assert set(spark.read.json(snapshot_path).columns) == set(old_record)
    assert collect_sorted_tuples(spark.read.json(snapshot_path), "chunk") == [("new",)]


def test_answers_are_published_as_single_named_file(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    answers_path = tmp_path / ANSWERS_FILE

    def publish(*questions: str) -> None:
        index = create_df(schemas.INDEX, [entry()])
        publication.publish_answers(
            create_questions_df(spark, questions), index, HashingModel(2)
        )

    publish("first", "a much longer second question")
    (answers_path.parent / "README").write_text("Not ours.")
    publish("z", "a")
    with inject_write_failures(publication.answers), pytest.raises(OSError):
        publish("lost")
    assert [
        json.loads(line)["query"] for line in answers_path.read_text().splitlines()
    ] == ["z", "a"]
    assert spark.read.json(str(answers_path)).count() == 2
    assert sorted(path.name for path in answers_path.parent.glob("[!.]*")) == [
        "README",
        answers_path.name,
    ]
