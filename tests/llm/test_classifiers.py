"""Tests for the language and quality models. Each synthetic language has its own alphabet."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from passagework.llm import queries
from passagework.llm.additive_model import BoostingSettings, fit_additive_model
from passagework.llm.language import (
    SubwordHasher,
    identify_language,
    train_language_model,
)
from passagework.llm.quality import feature_names, score_quality, train_quality_model
from passagework.llm.sampling import sample_labelled_rows
from passagework.sources.scratch import Scratch
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    numbered,
    generate_text,
    add_extra_columns,
)
from tests.support import collect_dicts, create_df, table, collect_sorted_tuples

ALPHABETS = {"north": "aeklmn", "south": "aeéñor", "east": "aeüßzw"}
LABELS_SCHEMA = "doc_id bigint, quality int"


def assign_fold(key: int, num_folds: int) -> int:
    return zlib.crc32(str(key).encode()) % num_folds


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    languages = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(languages)
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 3) == 1) for row in rows)
    held_out = [row for row in rows if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == languages[row["doc_id"]] for row in held_out]
    )
    assert accuracy >= 0.98 and np.mean([row["rejected"] for row in held_out]) <= 0.02
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


@pytest.fixture(scope="module")
def labelled_texts(spark):
    rows = [
        (n, generate_text(n, 5 + n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    return documents(
        [*rows, *rows[:9], (None, "no label"), (1, None, "void"), (2, "123", "void")]
    )


def test_language_prediction_uses_full_text_and_rejects_low_confidence(labelled_texts):
    model = train_language_model(labelled_texts)
    assert model.languages == ("east", "north", "south")
    mostly_east = (
        generate_text(0, 2000, ALPHABETS["north"])
        + " "
        + generate_text(0, 60_000, ALPHABETS["east"])
    )
    uppercase = generate_text("new", 30, ALPHABETS["south"]).upper()
    texts = [
        mostly_east,
        uppercase,
        uppercase,
        generate_text(0, 50, "жзиклм"),
        None,
        "",
        "12 + 3 😀",
    ]
    result_df = identify_language(add_extra_columns(numbered(texts), "score"), model)
    assert_extra_columns_preserved(collect_dicts(result_df))
    _, langs, rejected, scores = zip(
        *collect_sorted_tuples(result_df, "doc_id", "lang_pred", "rejected", "score")
    )
    assert langs[:3] + langs[4:] == ("east", "south", "south", "und", "und", "und")
    assert rejected == (False,) * 3 + (True,) * 4
    assert (
        scores[1] == scores[2] > 0.9 and 0 < scores[3] < 0.5 and scores[4:] == (0, 0, 0)
    )


def test_training_is_independent_of_partitioning(labelled_texts):
    input_dfs = labelled_texts, labelled_texts.repartition(7)
    first, second = (
        train_language_model(df, sample_size=50, steps=300) for df in input_dfs
    )
    assert np.array_equal(first.embeddings, second.embeddings)


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    model = train_language_model(documents([]))
    result_df = identify_language(numbered(["word", None]), model)
    assert collect_sorted_tuples(result_df, "doc_id", "lang_pred", "rejected") == [
        (0, "und", False),
        (1, "und", True),
    ]
    assert identify_language(documents([]), model).isEmpty()


def test_subwords_do_not_cross_word_boundaries():
    texts = pa.array(["é", "ab cd", "CD, ab!", "abcd"])[1:]
    (first, counts), (second, _), (third, _) = SubwordHasher().bags(texts)
    assert list(first) == list(second) != list(third) and counts.sum() == 2 * (
        2 + 3 + 2 + 1
    )


def test_balanced_sample_respects_size_limit_and_includes_rare_labels(spark):
    df = create_df(
        "key int, label string",
        [(n, "rare" if n < 5 else "common") for n in range(5000)],
    )
    with Scratch(spark) as scratch:
        sample_df = sample_labelled_rows(df, 100, True, scratch)
        assert collect_sorted_tuples(sample_df.groupBy("label").count()) == [
            ("common", 95),
            ("rare", 5),
        ]


def test_predicts_quality_of_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    rows = collect_sorted_tuples(queries.quality_scores(spark, sample_dir))
    assert len(rows) == len(table(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (assign_fold(doc_id, 5) == 0) and 0 <= score <= 1
        assert predicted == (score >= 0.3)
    held_out_correct = [
        row[3] == labels[row[0]] for row in rows if row[1] and row[0] in labels
    ]
    assert np.mean(held_out_correct) >= 0.97


def test_pairwise_interactions_learn_xor_but_main_effects_do_not():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model) -> float:
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    train = features[:4000], labels[:4000]
    baseline, pairwise = (
        fit_additive_model(*train, BoostingSettings(pairs=count)) for count in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert compute_accuracy(baseline) < 0.6 and compute_accuracy(pairwise) > 0.95


def test_quality_model_learns_from_noisy_labels(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 40)
                if n % 2
                else "$$$ ".join(generate_text(n, 40).split())
            ),
        )
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] * 2 + [
        (None, 1),
        (3, None),
        (5, 7),
        (99, 0),
        (7, 0),
    ]
    model = train_quality_model(
        documents([*rows, *rows, (None, None)]), create_df(LABELS_SCHEMA, labels)
    )
    assert len(model.terms) == len(feature_names()) + BoostingSettings().pairs
    texts = [
        generate_text("new", 90_000),
        "$$$ ".join(generate_text("new", 40).split()),
        None,
        "",
    ]
    scored_df = score_quality(
        add_extra_columns(numbered(texts), "score", "predicted"), model
    )
    assert_extra_columns_preserved(collect_dicts(scored_df))
    good, junk, null, empty = collect_sorted_tuples(
        scored_df, "doc_id", "predicted", "score"
    )
    assert (good[1], junk[1]) == (1, 0) and null[1:] == empty[1:] and 0 <= null[2] <= 1


def test_quality_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(documents([]), create_df(LABELS_SCHEMA, []))
    assert collect_sorted_tuples(
        score_quality(numbered(["text"]), model), "score", "predicted"
    ) == [(0.5, 1)]
    assert score_quality(documents([]), model).isEmpty()
