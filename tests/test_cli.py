import json

import pytest

from passagework.cli import main
from passagework.sources.collection import Collection
from tests.support import make_pdf, read_stored_lines, tagged


@pytest.fixture
def command(spark, tmp_path, capsys):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "sky.txt").write_text(
        "The sun is a star.\nThe moon has craters."
    )
    (tmp_path / "in" / "deep" / "sea.PDF").write_bytes(
        make_pdf(tagged("P", b"Whales sing."))
    )
    (tmp_path / "questions.txt").write_text(
        "Do whales sing?\n\nWhich star is the sun?\n"
    )

    def run_cli(subcommand: str, *arguments: str) -> str:
        main(
            [
                subcommand,
                str(tmp_path / "out"),
                *(arg.format(tmp_path) for arg in arguments),
            ]
        )
        return capsys.readouterr().out

    return run_cli


def read_top_result_texts(spark, tmp_path) -> list[str]:
    lines = read_stored_lines(Collection(spark, str(tmp_path / "out"), 64).answers)
    return [json.loads(line)["results"][0]["text"] for line in lines]


def test_run_ingests_folder_and_answers_questions(spark, tmp_path, command):
    output = command(
        "run", "--documents={}/in", "--questions={}/questions.txt", "--single-file"
    )
    assert "logged 3 records\nupserted 3, rejected 0, 3 in the index\n" in output
    assert read_top_result_texts(spark, tmp_path) == [
        "Whales sing.",
        "The sun is a star.",
    ]


def test_pipeline_steps_run_as_separate_commands(spark, tmp_path, command):
    assert "logged 3 records" in command(
        "ingest", "--documents={}/in", "--time=2020-01-01"
    )
    (tmp_path / "in" / "sky.txt").write_text("Our star is the sun.")
    assert "logged 2 records" in command(
        "ingest", "--documents={}/in", "--changed-only"
    )
    assert "logged 0 records" in command(
        "ingest", "--documents={}/in", "--changed-only"
    )
    assert "3 in the index" in command("refresh", "--recent")
    assert command("prune") == "deleted 1 entries, 2 remain\n"
    assert command("compact", "--keep-from=2021-01-01") == "kept 3 records, dropped 2\n"
    command("answer", "--questions={}/questions.txt")
    assert read_top_result_texts(spark, tmp_path) == [
        "Whales sing.",
        "Our star is the sun.",
    ]
    spark.sql("SELECT 'sea.PDF' path, now() withdrawn_at").write.parquet(
        f"{tmp_path}/notices"
    )
    output = command("withdraw", "--notices={}/notices")
    assert output == "erased 1 records, deleted 1 entries, 1 remain\n"


def test_watch_is_idempotent(spark, tmp_path, command):
    for _ in range(2):
        command("watch", "--documents={}/in", "--once")
    assert Collection(spark, str(tmp_path / "out"), 64).log.read().count() == 3


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("ingest --documents={}/nowhere", "nowhere does not exist"),
        ("answer --questions={}/nowhere", "there are no questions"),
        ("answer --questions={}/questions.txt", "nothing is stored"),
        ("answer --questions={}/questions.txt --hits=0", "not a positive"),
    ],
)
def test_usage_errors_exit_with_clear_message(
    command, capsys, tmp_path, arguments, message
):
    with pytest.raises(SystemExit):
        command(*arguments.split())
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_dimension_mismatch_fails_before_writing_log(spark, command, tmp_path):
    collection = Collection(spark, str(tmp_path / "out"), 64)
    collection.index.replace(collection.index.read())
    with pytest.raises(SystemExit):
        command("ingest", "--documents={}/in", "--dimension=32")
    assert not collection.log.exists()
