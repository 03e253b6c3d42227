"""Streaming search: answer incoming requests, and match new entries against standing queries."""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework import schemas
from passagework.operators import search
from passagework.operators.answers import assemble_answers
from passagework.operators.cells import Cells
from passagework.operators.requests import (
    rename_to_request_id,
    requests_to_queries,
    get_invalid_requests,
)
from passagework.operators.skew import top_n_per_key
from passagework.plans.approximate import CellIndex
from passagework.plans.concurrency import run_concurrently
from passagework.sources.collection import AnswerExport
from passagework.sources.scratch import Scratch
from passagework.sources.stored import Batch, StoredTable
from passagework.streaming.batches import Progress, start_foreach_batch


@dataclass(frozen=True)
class RequestOutputs:
    """Sinks for processed requests: flat hits, JSON Lines answers and quarantined requests."""

    hits: StoredTable
    answers: AnswerExport
    quarantine: StoredTable

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str) -> "RequestOutputs":
        return cls(
            StoredTable(spark, f"{output_dir}/hits", schemas.REQUEST_HITS),
            AnswerExport(spark, f"{output_dir}/answers"),
            StoredTable(spark, f"{output_dir}/quarantine", schemas.REJECTED_REQUESTS),
        )


class RequestSearcher:
    """Runs batches of ``(query_id, vector, source)`` queries against a static index.

    Queries with a source use exact search within that document. The rest use approximate search
    on ``ann_index``, which is built if missing. Results do not depend on how queries are batched,
    and only the documents and cells that a batch needs are scored.
    """

    def __init__(
        self, index: DataFrame, ann_index: CellIndex, k: int = search.DEFAULT_TOP_K
    ):
        self.dimension = ann_index.dimension
        self._index = index
        self._approximate = ann_index
        self._k = k

    def hits(self, queries: DataFrame) -> DataFrame:
        is_unscoped = F.col("source").isNull()
        unscoped = queries.filter(is_unscoped).drop("source")
        unscoped_hits = self._cells.search(unscoped, self._k, self._approximate.probes)
        scoped_hits = search.search_passages_in_source(
            queries.filter(~is_unscoped), self._index, self._k
        )
        return unscoped_hits.select(search.HIT_COLUMNS).unionByName(scoped_hits)

    @cached_property
    def _cells(self) -> Cells:
        if not self._approximate.exists():
            self._approximate.build(search.select_entry_vectors(self._index, "text"))
        return self._approximate.open()


def answer_streaming_requests(
    requests: DataFrame,
    progress: Progress,
    searcher: RequestSearcher,
    outputs: RequestOutputs,
) -> StreamingQuery:
    """Deduplicate requests by ``request_id`` and answer each once.

    IDs stay in the state store indefinitely, because a duplicate can arrive at any time.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with Scratch(outputs.hits.spark) as scratch:
            new_requests = scratch.stage(batch_df)
            queries = requests_to_queries(
                new_requests, searcher.dimension, "source", "query"
            )
            hits = scratch.stage(searcher.hits(queries.drop("query")))
            answers = assemble_answers(queries, hits, datetime.now(timezone.utc)).drop(
                "query_id"
            )
            invalid_requests = get_invalid_requests(new_requests, searcher.dimension)
            run_concurrently(
                new_requests.sparkSession,
                lambda: outputs.hits.append(rename_to_request_id(hits), batch),
                lambda: outputs.answers.append(answers, batch),
                lambda: outputs.quarantine.append(invalid_requests, batch),
            )

    return start_foreach_batch(
        requests.dropDuplicates(["request_id"]), write_batch, progress
    )


def track_top_k_matches(
    entries: DataFrame,
    progress: Progress,
    queries: DataFrame,
    best: StoredTable,
    k: int = search.DEFAULT_TOP_K,
) -> StreamingQuery:
    """Maintain each query's ``k`` nearest neighbors as entries with new IDs arrive."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        def merge_new_hits(existing: DataFrame) -> DataFrame:
            candidates = existing.unionByName(
                search.search_passages(queries, batch_df, k)
            )
            return top_n_per_key(candidates, ["query_id"], ["distance", "id"], k)

        best.rewrite(merge_new_hits, batch)

    return start_foreach_batch(entries, write_batch, progress)
