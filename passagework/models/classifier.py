"""Train and save a logistic regression classifier, and evaluate it on held-out examples."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

_PROBABILITY_BINS = 10_000


class EvaluationMetrics(NamedTuple):
    """Model metrics on held-out examples. A metric is None if it is undefined for those examples."""

    examples: int
    accuracy: float | None
    area_under_roc: float | None
    positive_share: float | None
    mean_probability: float | None


class TrainingResult(NamedTuple):
    """Predicted ``probability`` for examples outside the training set, and evaluation metrics."""

    predictions: DataFrame
    quality: EvaluationMetrics


def train(examples: DataFrame, model_path: str) -> TrainingResult:
    """Fit a model, save it to ``model_path`` (which must not exist yet), and evaluate it.

    ``examples`` has a ``features`` array, a boolean ``target`` (null if unlabelled), and a boolean
    ``held_out``. It is scanned several times, so it should be materialized as a table.
    """
    is_training = F.col("target").isNotNull() & ~F.col("held_out")
    training_set = examples.filter(is_training).select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("target").cast("double").alias("label"),
    )
    if training_set.isEmpty():
        logger.warning(
            "nothing to learn from: %s is not stored, and all odds are even", model_path
        )
        predictions = examples.drop("features").withColumn("probability", F.lit(0.5))
    else:
        estimator = LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-4, family="binomial"
        )
        estimator.fit(training_set).save(model_path)
        # Reload the model: a freshly fitted one references its session, which cannot always be
        # serialized to the executors.
        predictions = predict(examples.filter(~is_training), model_path)
    metrics = evaluate(predictions.filter(F.col("target").isNotNull()))
    logger.info("trained %s: %s", model_path, metrics)
    return TrainingResult(predictions, metrics)


def predict(examples: DataFrame, model: LogisticRegressionModel | str) -> DataFrame:
    """Replace ``features`` with the predicted ``probability``. Accepts a fitted model or its path."""
    if isinstance(model, str):
        model = LogisticRegressionModel.load(model)
    scored = model.transform(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return scored.select(*examples.drop("features").columns, probability)


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    """Evaluate ``probability`` against ``target`` in a single pass, without sorting the examples."""
    probability = F.col("probability")
    target = F.col("target")
    bins = predictions.groupBy(
        F.floor(probability * _PROBABILITY_BINS).alias("bin")
    ).agg(
        F.count_if(target).alias("positives"),
        F.count_if(~target).alias("negatives"),
        F.count_if((probability >= 0.5) == target).alias("right"),
        F.sum(probability).alias("expected"),
    )
    # ROC AUC is the fraction of (positive, negative) pairs ranked correctly; ties count as half.
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    n_positives = F.sum("positives")
    n_negatives = F.sum("negatives")
    n_examples = n_positives + n_negatives
    summary = bins.withColumn("pairs", F.col("positives") * negatives_below).agg(
        F.coalesce(n_examples, F.lit(0)),
        F.sum("right") / n_examples,
        F.try_divide(F.sum("pairs"), n_positives.cast("double") * n_negatives),
        n_positives / n_examples,
        F.sum("expected") / n_examples,
    )
    return EvaluationMetrics(*summary.first())
