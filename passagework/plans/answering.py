"""Jobs that answer questions and search requests, and load previously exported answers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.times import as_utc
from passagework.functions.vectors import is_valid_vector
from passagework.models.embedding import Embedder
from passagework.operators import answers, exported_lines, search
from passagework.operators.requests import (
    rename_to_request_id,
    requests_to_queries,
    get_invalid_requests,
)
from passagework.plans.concurrency import run_concurrently
from passagework.sources.collection import AnswerExport
from passagework.sources.scratch import Scratch
from passagework.sources.stored import Batch, StoredTable


def answer(
    questions: DataFrame,
    index: DataFrame,
    model: Embedder,
    output: AnswerExport,
    scratch: Scratch,
    time: datetime | None = None,
    *,
    k: int = search.DEFAULT_TOP_K,
    batch: Batch | None = None,
    single_file: bool = False,
    overwrite: bool = True,
) -> DataFrame:
    """Export an answer for every ``(query_id, query)`` row, and return the search hits."""
    hits = scratch.stage(
        search.search_passages(search.questions_to_queries(questions, model), index, k)
    )
    output.export(
        answers.assemble_answers(questions, hits, as_utc(time)),
        batch,
        single_file,
        overwrite,
    )
    return hits


def search_unscoped_requests(
    requests: DataFrame,
    index: DataFrame,
    dimension: int,
    quarantine: StoredTable,
    k: int = search.DEFAULT_TOP_K,
) -> DataFrame:
    """Run a bulk exact search for requests with no ``source``. Hits omit the passage text."""
    unscoped = requests.filter(F.col("source").isNull())
    quarantine.append(get_invalid_requests(unscoped, dimension))
    return rename_to_request_id(
        search.search_passages_bulk(requests_to_queries(unscoped, dimension), index, k)
    )


def search_requests_by_source(
    requests: DataFrame,
    index: DataFrame,
    dimension: int,
    quarantine: StoredTable,
    scratch: Scratch,
    k: int = search.DEFAULT_TOP_K,
) -> DataFrame:
    """Run an exact search for each request with a ``source``, restricted to that document.

    Requests with no hits are quarantined with reason "bad_vector" or "unknown_source".
    """
    scoped = requests.filter(F.col("source").isNotNull())
    queries = requests_to_queries(scoped, dimension, "source")
    hits = scratch.stage(
        rename_to_request_id(search.search_passages_in_source(queries, index, k))
    )
    unanswered = scoped.dropDuplicates(["request_id"]).join(
        hits, "request_id", "left_anti"
    )
    reason = F.when(is_valid_vector("query_embedding", dimension), "unknown_source")
    quarantine.append(unanswered.withColumn("reason", reason.otherwise("bad_vector")))
    return hits


def load_answers(
    lines: DataFrame, results: StoredTable, quarantine: StoredTable
) -> None:
    """Load exported ``(line_id, line)`` rows as one row per result; quarantine malformed lines."""
    with Scratch(lines.sparkSession) as scratch:
        parsed = scratch.stage(exported_lines.parse_answer_lines(lines))
        run_concurrently(
            lines.sparkSession,
            lambda: quarantine.replace(exported_lines.damaged_lines(parsed)),
            lambda: results.replace(
                answers.explode_results(exported_lines.filter_valid_lines(parsed))
            ),
        )
