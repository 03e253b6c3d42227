"""An interpretable text quality classifier based on an additive model of lookup tables."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.arrow import to_matrix, to_vectors
from passagework.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from passagework.llm.arrays import Words, list_counts
from passagework.llm.frames import sliced_udf, text_column
from passagework.llm.sampling import sample_labelled_rows
from passagework.llm.statistics import (
    SYMBOLS,
    count_bytes,
    count_duplicates,
    count_lines,
    count_repeated_words,
    word_chars,
)
from passagework.sources.scratch import Scratch

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": SYMBOLS,
    "punctuation_share": string.punctuation.encode(),
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-independent features for each text, in the order models expect."""
    words = Words(texts)
    char_counts = word_chars(words)
    word_lengths = words.ends - words.starts
    line_counts, repeated_line_counts = count_lines(texts)
    same_as_previous = np.append(False, np.diff(words.hashes) == 0)[: len(word_lengths)]
    same_as_previous[words.offsets[:-1][words.counts > 0]] = False

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(words.counts, 1)

    def share_of_words(mask: np.ndarray) -> np.ndarray:
        return per_word(list_counts(mask, words.offsets))

    last_bytes = words.data[words.ends - 1]
    return {
        "words": words.counts,
        "word_length": per_word(char_counts),
        "lines_per_word": per_word(line_counts),
        "repeated_line_share": repeated_line_counts / np.maximum(line_counts, 1),
        "short_word_share": share_of_words(word_lengths <= 3),
        "long_word_share": share_of_words(word_lengths >= 16),
        "full_stop_share": share_of_words(last_bytes == ord(".")),
        "comma_share": share_of_words(last_bytes == ord(",")),
        "stutter_share": share_of_words(same_as_previous),
        "recurring_word_share": per_word(count_duplicates(words.hashes, words.offsets)),
        "repeated_phrase_share": per_word(count_repeated_words(words, 4)),
    } | {
        name: count_bytes(words, byte_values) / np.maximum(char_counts, 1)
        for name, byte_values in _CHARACTER_CLASSES.items()
    }


def feature_names() -> list[str]:
    """Return the feature names, as indexed by ``Term.features`` in a quality model."""
    return list(text_features(pa.array([], pa.string())))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample_size: int = 40_000,
    boosting: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train a quality model on the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``sample_size`` documents are sampled, uniformly so that scores are probabilities, and
    only their features are collected to the driver. Null ids and other label values are ignored,
    duplicate rows count once, and a document with both labels counts once per label.
    """
    labels_df = labels.select("doc_id", F.col(label).try_cast("int")).toDF(
        "key", "label"
    )
    texts = documents.select(F.col("doc_id").alias("key"), text_column().alias("text"))
    valid_labels_df = labels_df.filter(F.col("label").isin(0, 1)).join(
        texts, "key", "left_semi"
    )
    features = sliced_udf(
        lambda batch: to_vectors(_feature_matrix(batch)), "array<double>"
    )("text")
    with Scratch(documents.sparkSession) as scratch:
        sample_df = texts.join(
            sample_labelled_rows(valid_labels_df, sample_size, False, scratch), "key"
        )
        features_df = sample_df.select(
            "key", "label", features.alias("features")
        ).distinct()
        table = (
            features_df.orderBy("key", "label", "features").limit(sample_size).toArrow()
        )
    feature_matrix = to_matrix(table["features"], len(feature_names()))
    return fit_additive_model(
        np.asfortranarray(feature_matrix), np.asarray(table["label"]), boosting
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Only ``text`` is read, so duplicate rows get the same score. Null text is scored as empty.
    """
    score_udf = sliced_udf(
        lambda batch: pa.array(model.probabilities(_feature_matrix(batch))), "double"
    )
    scored_df = documents.withColumn(
        "score", score_udf.asNondeterministic()(text_column())
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values())).astype(np.float64)
