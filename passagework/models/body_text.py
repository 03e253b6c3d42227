"""Classify body text versus headings, lists and boilerplate using only text features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import strip
from passagework.models import classifier
from passagework.operators.chunking import BODY_LABEL
from passagework.sources.scratch import stage

_FOLDS = 5

# Language-independent regex features, matched against the stripped text.
_FEATURE_PATTERNS = {
    "is blank": r"\A\z",
    "ends a sentence": r"[.!?]\p{P}?\z",
    "ends in a digit": r"\d\z",
    "starts with a capital": r"\A\p{P}?\p{Lu}",
    "starts with a bullet": r"\A[\p{P}\p{S}]\s",
    "starts with a counter": r"\A[(\[]?(\d{1,3}|\p{Ll})[.)\]]\s",
    "starts with a numbered name": r"\A\p{L}+\.? \d+[:.]",
    "has lower case": r"\p{Ll}",
    "has a lower-case word": r"\s\p{Ll}",
    "has a symbol": r"[=|]",
}


def with_features(items: DataFrame) -> DataFrame:
    """Add a ``features`` array of length, punctuation and regex features computed from ``text``."""
    text = F.col("_stripped")
    length = F.length(text)
    counts = [
        length,
        *(F.regexp_count(text, F.lit(pattern)) for pattern in ("[.!?]", "[,;]")),
    ]
    flags = [
        *(length > limit for limit in (40, 120, 300)),
        *map(text.rlike, _FEATURE_PATTERNS.values()),
    ]
    features = F.array(*map(F.log1p, counts), *(flag.cast("double") for flag in flags))
    stripped = items.withColumn("_stripped", F.coalesce(strip("text"), F.lit("")))
    return stripped.withColumn("features", features).drop("_stripped")


def train(items: DataFrame, model_path: str) -> classifier.TrainingResult:
    """Train on the parser's labels, holding out every fifth item of each document.

    Predictions have the columns ``(path, item_index, held_out, is_body)`` and cover the held-out
    and unlabelled items.
    """
    is_labelled = F.col("label").isNotNull()
    examples = with_features(items.filter(F.col("text").isNotNull())).select(
        "path",
        "item_index",
        (is_labelled & (F.pmod("item_index", F.lit(_FOLDS)) == _FOLDS - 1)).alias(
            "held_out"
        ),
        (F.col("label") == BODY_LABEL).alias("target"),
        "features",
    )
    result = classifier.train(
        stage(examples.dropDuplicates(["path", "item_index"])), model_path
    )
    is_body = (F.col("probability") >= 0.5).alias("is_body")
    predictions = result.predictions.select("path", "item_index", "held_out", is_body)
    return classifier.TrainingResult(predictions, result.quality)


def fill_labels(items: DataFrame, model_path: str) -> DataFrame:
    """Assign the body label to unlabelled items that the saved model classifies as body text."""
    is_unlabelled = F.col("label").isNull()
    scored = classifier.predict(with_features(items.filter(is_unlabelled)), model_path)
    predicted = scored.withColumn(
        "label", F.when(F.col("probability") >= 0.5, BODY_LABEL)
    )
    return items.filter(~is_unlabelled).unionByName(predicted.drop("probability"))
