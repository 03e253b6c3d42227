"""Readers for line-delimited inputs: question lists and exported JSON Lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import schemas
from passagework.sources.filesystem import Folder, escape_glob


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``(line_id, line)`` rows. IDs are unique and increase within a file."""
    lines = spark.read.text(paths, recursiveFileLookup=True)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), lines.value.alias("line")
    )


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(query_id, query)`` rows from Parquet or a text file with one question per line."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there are no questions at {path}")
    path = escape_glob(path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.QUESTIONS).parquet(path)
    return read_lines(spark, path).filter(F.col("line") != "").toDF("query_id", "query")


def create_questions_df(spark: SparkSession, questions: Iterable[str]) -> DataFrame:
    """Create a ``(query_id, query)`` DataFrame, assigning IDs in input order."""
    return spark.createDataFrame(list(enumerate(questions)), schemas.QUESTIONS)
