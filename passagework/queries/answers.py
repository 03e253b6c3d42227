"""Queries that export answers and analyse answers from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from passagework.operators import answers
from passagework.operators.exported_lines import filter_valid_lines, parse_answer_lines
from passagework.plans import answering
from passagework.queries.inputs import RUN_TIME, load_current_model, new_table
from passagework.sources.collection import AnswerExport
from passagework.sources.scratch import Scratch
from passagework.sources.tables import read_spread, read_table


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored question's three nearest passages as JSON Lines, and return them."""
    scratch = Scratch(spark)
    questions = read_table(spark, data_dir, "questions")
    hits = answering.answer(
        questions,
        read_table(spark, data_dir, "vector_index"),
        load_current_model(spark, data_dir),
        AnswerExport(spark, scratch.path("answers")),
        scratch,
        RUN_TIME,
    )
    return answers.assemble_answers(questions, hits, RUN_TIME)


def answers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of exported answers into a flat table of hits."""
    lines = read_spread(spark, data_dir, "answer_lines")
    results = new_table(spark, "results")
    answering.load_answers(lines, results, new_table(spark, "damaged_lines"))
    return results.read()


def answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in which the passages retrieved for a question changed."""
    return answers.find_changed_answers(_read_past_answers(spark, data_dir))


def hit_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance quantiles of past hits by month and rank."""
    return answers.distance_quantiles(
        answers.explode_results(_read_past_answers(spark, data_dir))
    )


def frequent_passages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that appear most frequently in past answers."""
    return answers.find_frequent_passages(
        answers.explode_results(_read_past_answers(spark, data_dir))
    )


def _read_past_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_lines(
        parse_answer_lines(read_spread(spark, data_dir, "answer_lines"))
    )
