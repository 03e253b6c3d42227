import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagework import schemas
from passagework.models import body_text, classifier
from passagework.models.embedding import TokenVectorModel
from passagework.models.word_vectors import learn_word_vectors
from passagework.queries import learning
from passagework.queries.shared_sql import usable
from passagework.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    table,
    collect_sorted_tuples,
)

EXAMPLES_SCHEMA = "number int, features array<double>, target boolean, held_out boolean"


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_body_text_model_classifies_held_out_items(spark, sample_dir):
    labels = {
        (row["path"], row["item_index"]): row["label"]
        for row in table(sample_dir, "text_items")
        if row["text"] is not None
        and (row["label"] is None or row["item_index"] % 5 == 4)
    }
    rows = collect_sorted_tuples(learning.body_item_model(spark, sample_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, label is not None) for key, label in labels.items()
    )
    assert (
        np.mean([row[3] == (labels[row[:2]] == "text") for row in rows if row[2]])
        >= 0.85
    )


def test_saved_model_labels_unseen_items(spark, tmp_path):
    templates = [
        ("text", "A whole sentence, with a clause."),
        ("list_item", "- a point"),
    ]
    items = create_df(
        schemas.ITEMS, [("a", None, n, *templates[n % 2]) for n in range(20)] * 2
    )
    model_path = str(tmp_path / "model")
    assert body_text.train(items, model_path).quality[:2] == (4, 1.0)
    unseen_items = [
        (None, "Another one, much like it."),
        (None, "- more"),
        ("title", "Kept, as it is."),
    ]
    unseen_df = create_df(
        schemas.ITEMS, [("b", None, n, *item) for n, item in enumerate(unseen_items)]
    )
    labelled_df = body_text.fill_labels(unseen_df, model_path)
    assert collect_sorted_tuples(labelled_df, "item_index", "label") == [
        (0, "text"),
        (1, None),
        (2, "title"),
    ]


def test_relevance_model_scores_every_held_out_pair(spark, data_dir, sample_dir):
    pairs_sql = f"""
        SELECT request_id, id, bool_or(relevant) AS relevant FROM hit_labels
        WHERE relevant IS NOT NULL AND request_id % 5 = 0 AND id IN (SELECT id FROM vector_index)
          AND request_id IN (
              SELECT request_id FROM search_requests WHERE {usable("query_embedding")}
          )
        GROUP BY ALL
    """
    predictions = learning.relevance_model(spark, data_dir)
    assert_same_rows(predictions.drop("probability"), run_sql(data_dir, pairs_sql))
    labels, probabilities = zip(
        *collect_sorted_tuples(predictions, "relevant", "probability")
    )
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    if data_dir == sample_dir:
        assert area_under_roc(labels, probabilities) >= 0.8
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.1)


def test_held_out_labels_are_used_for_evaluation_only(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, [n % 2 + rng.gauss(0, 1)], n % 2 == 1, n % 3 == 0) for n in range(150)]
    examples = create_df(EXAMPLES_SCHEMA, rows)
    flipped_examples = examples.withColumn(
        "target", F.col("target") != F.col("held_out")
    )
    baseline_result = classifier.train(examples, str(tmp_path / "first"))
    flipped_result = classifier.train(flipped_examples, str(tmp_path / "second"))
    assert_same_rows(
        baseline_result.predictions.drop("target"),
        flipped_result.predictions.drop("target"),
    )
    expected_auc = area_under_roc(
        *zip(
            *collect_sorted_tuples(baseline_result.predictions, "target", "probability")
        )
    )
    assert baseline_result.quality.area_under_roc == pytest.approx(
        expected_auc, abs=0.002
    )


@pytest.mark.parametrize("target", [False, True])
def test_single_class_training_predicts_that_class(spark, tmp_path, target):
    examples = create_df(
        EXAMPLES_SCHEMA, [(0, [1.0], target, False), (1, [2.0], None, False)]
    )
    result = classifier.train(examples, str(tmp_path / "model"))
    assert collect_sorted_tuples(result.predictions, "probability") == [
        (float(target),)
    ]
    assert result.quality == (0, None, None, None, None)


def test_words_with_shared_contexts_have_similar_vectors(spark):
    texts = [
        "sun heat",
        "star heat",
        "rain cloud",
        "snow cloud",
        "rain cloud",
        None,
        "",
    ]
    weights = learn_word_vectors(create_df("text string", list(zip(texts))), "text", 2)
    vectors = {
        word: vector / np.linalg.norm(vector)
        for word, _, vector in collect_sorted_tuples(weights)
    }
    assert (
        vectors["sun"] @ vectors["star"] > 0.5 > abs(vectors["heat"] @ vectors["cloud"])
    )
    assert learn_word_vectors(
        create_df("text string", [("123",)]), "text", passes=1
    ).isEmpty()


def test_large_vocabulary_is_fully_embedded(spark):
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    texts = spark.range(140_000).select(F.concat(F.lit("word "), word).alias("text"))
    weights = learn_word_vectors(texts, "text", 2, passes=1, max_broadcast=8)
    assert (
        weights.filter(F.exists("vector", lambda value: value != 0)).count() == 140_001
    )


def test_learned_word_vectors_agree_with_relevance_labels(spark, sample_dir):
    model = TokenVectorModel(learning.corpus_embedding_model(spark, sample_dir), 64)

    def embed_table(table_name: str, key_col: str, text_col: str) -> dict:
        df = (
            read_table(spark, sample_dir, table_name).select(key_col, text_col).dropna()
        )
        return dict(
            collect_sorted_tuples(
                model.embed(df, text_col, "vector"), key_col, "vector"
            )
        )

    chunk_vectors = embed_table("vector_index", "id", "chunk")
    query_vectors = embed_table("search_requests", "request_id", "query")
    labelled_scores = [
        (
            row["relevant"],
            np.dot(query_vectors[row["request_id"]], chunk_vectors[row["id"]]),
        )
        for row in table(sample_dir, "hit_labels")
        if row["relevant"] is not None
        and row["request_id"] in query_vectors
        and row["id"] in chunk_vectors
    ]
    assert area_under_roc(*zip(*labelled_scores)) >= 0.8
