from pyspark.sql import Observation
from pyspark.sql import functions as F

from passagework.models import classifier
from tests.support import create_df


def test_training_succeeds_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = [([n % 2 + n / 100], n % 2 == 1, n >= 30) for n in range(40)]
    examples = create_df(
        "features array<double>, target boolean, held_out boolean", rows
    )
    metrics = classifier.train(examples, str(tmp_path / "model")).quality
    assert (metrics.examples, metrics.accuracy) == (10, 1.0)
