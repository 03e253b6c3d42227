from collections import Counter

import pytest

import corpus_pipeline
from passagework.sources.scratch import Scratch
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    add_extra_columns,
)
from tests.support import collect_dicts, get_physical_plan

RESULT_COLUMNS = "score", "rejected", "kept", "removed_words", "size", "copy"


def test_each_stage_processes_previous_stage_output(spark):
    alphabets = {"north": "aeklmn", "south": "aeéñor", "east": "aeüßzw"}
    langs = [list(alphabets)[n % 3] for n in range(60)]
    rows = [
        (n, generate_text(n, 120, alphabets[lang]), lang, "ab"[n % 2])
        for n, lang in enumerate(langs)
    ]
    unique_text = generate_text("own", 80, alphabets["north"])
    duplicate_span = " ".join(rows[0][1].split()[:60])
    rows += [
        (100, None, "north", "a"),
        (101, "", None, None),
        (102, rows[1][1] + " more", "south", "a"),
        (103, f"{unique_text} {duplicate_span}", None, None),
        (104, duplicate_span, "north", "b"),
        (None, generate_text("long", 9000, alphabets["east"]), "east", "b"),
        rows[2],
    ]
    docs = input_df = add_extra_columns(documents(rows), *RESULT_COLUMNS)
    results = []
    with Scratch(spark) as scratch:
        for _, run_stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_df.dtypes
            docs = scratch.stage(run_stage(spark, docs, ""))
            results.append(collect_dicts(docs))
            assert_extra_columns_preserved(results[-1])
            assert all(
                row[name] == name for row in results[-1] for name in RESULT_COLUMNS
            )

    identified, doc_deduped, span_deduped, mixed, encoded = (
        Counter(row["doc_id"] for row in result) for result in results
    )
    assert identified == Counter([*range(60), 2, 102, 103, 104, None])
    assert doc_deduped == Counter([*range(60), 103, 104, None])
    assert span_deduped == Counter([*range(60), 103, None])
    assert [
        (row["text"], row["n_chars"]) for row in results[2] if row["doc_id"] == 103
    ] == [(unique_text, len(unique_text))]
    assert (
        mixed == encoded
        and set(mixed) == set(span_deduped)
        and set(mixed.values()) == {1, 2}
    )
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"])
        for row in results[4]
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_corpus_without_text_produces_no_tokens(spark, tmp_path, rows):
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.isEmpty()


def test_encoding_plan_has_one_arrow_eval_each_for_short_and_long_texts(spark):
    docs = documents(
        [(1, generate_text("short", 20)), (2, generate_text("long", 9000))]
    )
    assert (
        get_physical_plan(corpus_pipeline.encode_tokens(spark, docs, "")).count(
            "ArrowEvalPython"
        )
        == 2
    )
