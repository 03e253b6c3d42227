import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from passagework import schemas
from passagework.operators.answers import assemble_answers
from passagework.operators.records import newest_per_id
from passagework.sources.collection import VectorIndex
from passagework.sources.filesystem import Folder
from passagework.sources.scratch import Scratch, get_checkpoint_dir, stage, workspace
from passagework.sources.stored import Batch, KeyedTable, StoredTable
from tests.support import (
    NOON,
    entry,
    create_df,
    record,
    list_data_files,
    read_stored_lines,
    collect_sorted_tuples,
)


@pytest.fixture
def numbers(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "a table [1]"), "id bigint")


def test_missing_table_reads_empty_and_is_created_on_write(spark, numbers):
    assert not numbers.exists()
    assert numbers.read().dtypes == [("id", "bigint")] and numbers.read().isEmpty()
    numbers.append(spark.range(1))
    numbers.append(spark.range(2))
    assert numbers.exists() and collect_sorted_tuples(numbers.read()) == [
        (0,),
        (0,),
        (1,),
    ]


def test_replace_can_read_same_table_and_retains_one_previous_version(
    spark, numbers, tmp_path
):
    numbers.append(spark.range(2))
    numbers.note(kept=1, changed=1)
    for _ in range(3):
        numbers.replace(numbers.read().withColumn("id", F.col("id") + 5))
    numbers.note(changed=2)
    assert collect_sorted_tuples(numbers.read()) == [(15,), (16,)]
    assert numbers.notes() == {"kept": 1, "changed": 2}
    assert {path.name for path in tmp_path.iterdir()} == {
        "a table [1]",
        "_a table [1].previous",
    }


def test_replace_recovers_from_failure_between_renames(spark, numbers):
    def fail_mid_swap(folder, source, target):
        if not folder.exists(target):
            raise OSError("the job was killed")

    numbers.append(spark.range(1))
    with patch.object(Folder, "finish_swap", fail_mid_swap), pytest.raises(OSError):
        numbers.replace(spark.range(5, 6), Batch("run"))
    assert numbers.holds(Batch("run")) and collect_sorted_tuples(numbers.read()) == [
        (5,)
    ]


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("Years of work.")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "thesis.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, numbers):
    numbers.append(spark.range(1))
    failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("out of order")
    )
    with pytest.raises(Exception, match="out of order"):
        numbers.replace(spark.range(100).select(failing_col.alias("id")), Batch("run"))
    assert collect_sorted_tuples(numbers.read()) == [(0,)] and not numbers.holds(
        Batch("run")
    )


def test_rewrite_fails_on_concurrent_append_without_data_loss(spark, numbers):
    def append_during_rewrite(df):
        numbers.append(spark.range(5, 6))
        return df

    numbers.append(spark.range(1))
    with pytest.raises(FileExistsError):
        numbers.rewrite(append_during_rewrite)
    assert collect_sorted_tuples(numbers.read()) == [(0,), (5,)]


def test_batch_append_is_idempotent(spark, numbers):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        numbers.append(spark.range(1), batch)
    assert numbers.read().count() == 3


def test_batch_append_recovers_from_failed_file_move(spark, numbers):
    with patch.object(Folder, "move_contents", side_effect=OSError), pytest.raises(
        OSError
    ):
        numbers.append(spark.range(9), Batch("run"))
    numbers.append(spark.range(9), Batch("run"))
    assert collect_sorted_tuples(numbers.read()) == collect_sorted_tuples(
        spark.range(9)
    )


@pytest.mark.parametrize("schema", ["id int", "other bigint", "id bigint, extra int"])
def test_append_rejects_schema_mismatch(numbers, schema):
    with pytest.raises(ValueError, match="has the schema"):
        numbers.append(create_df(schema, []))


def test_upsert_replaces_by_key_and_rewrites_only_affected_buckets(spark, tmp_path):
    schema = "value int, key string"
    table = KeyedTable(spark, str(tmp_path), schema, key="key", buckets=64)
    expected = {}
    for step, keys in enumerate(["aabc", "bdd", "bd", "ce", "a"]):
        files_before = set(list_data_files(table))
        table.upsert(create_df(schema, [(step, key) for key in keys]))
        expected |= {key: [(step, key)] * keys.count(key) for key in keys}
        assert collect_sorted_tuples(table.read()) == sorted(sum(expected.values(), []))
        assert len(
            {file.parent for file in files_before ^ set(list_data_files(table))}
        ) == len(set(keys))
    KeyedTable(spark, str(tmp_path), schema, key="key").delete(
        create_df("key string", [("d",)])
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "key") == [
        *zip("abce")
    ]


def test_null_key_matches_no_stored_row(spark, tmp_path):
    schema = "value int, key string"
    table = KeyedTable(spark, str(tmp_path), schema, key="key")
    for step, keys in enumerate([[None, "", "a", "b"], [None, "", "a", "a"], []]):
        table.upsert(create_df(schema, [(step, key) for key in keys]))
    assert collect_sorted_tuples(table.read()) == [
        (0, None),
        (0, "b"),
        (1, None),
        (1, ""),
        (1, "a"),
        (1, "a"),
    ]
    matched_df = table.lookup(create_df("key string", [(None,), ("b",), ("b",)]))
    assert collect_sorted_tuples(matched_df, "value", "key") == [(0, "b")]


def test_externally_written_parquet_table_opens_as_index(collection):
    create_df(schemas.INDEX, [entry("a"), entry("b")]).write.parquet(
        collection.locations.index
    )
    assert collection.index.exists() and collection.index.read().count() == 2
    for name in "bc":
        collection.index.upsert(create_df(schemas.INDEX, [entry(name, chunk="new")]))
    assert collect_sorted_tuples(collection.index.read(), "chunk") == [
        ("new",),
        ("new",),
        ("text",),
    ]


def test_index_rejects_dimension_mismatch(spark, collection):
    collection.index.replace(create_df(schemas.INDEX, [entry()]))
    with pytest.raises(ValueError, match="has the dimension 2, not 3"):
        VectorIndex(spark, collection.locations.index, 3).read()


def test_log_is_partitioned_by_date(collection):
    days = ["2025-03-10", "2025-03-11", None]
    collection.log.append(
        create_df(schemas.LOG, [record(processed_dt=day) for day in days])
    )
    collection.log.append(create_df(schemas.LOG, []))
    assert [file.parent.name for file in list_data_files(collection.log)] == [
        "processed_dt=2025-03-10",
        "processed_dt=2025-03-11",
        "processed_dt=__HIVE_DEFAULT_PARTITION__",
    ]
    assert collect_sorted_tuples(collection.log.read(), "processed_dt") == [
        (None,),
        *zip(days[:2]),
    ]


def test_snapshot_export_orders_fields_and_overwrites_previous(collection):
    for source in ("old.pdf", "ñ.pdf"):
        log_df = create_df(schemas.LOG, [record(source, 0), record(source, 1)])
        collection.snapshot.export(newest_per_id(log_df), single_file=True)
    assert [file.name for file in list_data_files(collection.snapshot)] == [
        "snapshot.jsonl"
    ]
    first_line, _ = sorted(read_stored_lines(collection.snapshot))
    assert first_line.startswith(
        '{"id":"ñ.pdf_chunk_0","processed_at":"2025-03-10T12:00:00.000000Z"'
    )
    assert list(json.loads(first_line))[2:] == [
        "processed_dt",
        "chunk",
        "metadata",
        "embeddings",
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_answers_are_written_in_question_order(collection, single_file):
    texts = ["¿Qué año? 😀", None, *map(str, range(40))]
    questions_df = create_df(schemas.QUESTIONS, list(enumerate(texts))[::-1])
    hits_df = create_df(schemas.HITS, [(0, 2, "b", None, 0.5), (0, 1, "a", "z", 0.0)])
    collection.answers.export(
        assemble_answers(questions_df, hits_df, NOON), single_file=single_file
    )
    lines = read_stored_lines(collection.answers)
    assert [json.loads(line)["query"] for line in lines] == texts
    assert lines[:2] == [
        '{"processed_at":"2025-03-10T12:00:00.000000","query":"¿Qué año? 😀",'
        '"results":[{"text":"z","similarity":0.0},{"text":null,"similarity":0.5}]}',
        '{"processed_at":"2025-03-10T12:00:00.000000","query":null,"results":[]}',
    ]
    assert not single_file or len(list_data_files(collection.answers)) == 1
    with pytest.raises(FileExistsError):
        collection.answers.export(
            assemble_answers(questions_df.limit(1), hits_df, NOON), overwrite=False
        )
    assert read_stored_lines(collection.answers) == lines


def test_externally_written_answers_are_replaced_only_with_overwrite(spark, collection):
    answers_dir = Path(collection.locations.answers)
    answers_dir.mkdir(parents=True)
    (answers_dir / "answers.jsonl").write_text('{"query": "theirs"}\n')
    answers_df = assemble_answers(
        create_df(schemas.QUESTIONS, [(0, "ours")]), create_df(schemas.HITS, []), NOON
    )
    with pytest.raises(FileExistsError):
        collection.answers.export(answers_df, overwrite=False)
    for _ in range(2):
        collection.answers.export(answers_df)
    actual_df = spark.read.json(str(answers_dir))
    assert actual_df.columns == ["processed_at", "query", "results"]
    assert collect_sorted_tuples(actual_df, "query") == [("ours",)]


def test_workspace_cleans_up_only_its_own_staged_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = stage(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with workspace():
        assert (
            stage(outer_df).count() == 2
            and set(checkpoint_dir.iterdir()) > paths_before
        )
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 2


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        Path(get_checkpoint_dir(session)).is_dir()
        and get_checkpoint_dir(session) == checkpoint_dirs[1]
    )


def test_cluster_session_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
