"""Publish the log, snapshot and answers to fixed paths, for jobs that do not use this library."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from passagework.functions.times import as_utc
from passagework.models.embedding import Embedder
from passagework.operators import search
from passagework.operators.answers import assemble_answers
from passagework.operators.records import newest_per_id
from passagework.sources.collection import AnswerExport, ChunkLog, SnapshotExport
from passagework.sources.stored import Batch

# Paths under the root: a date-partitioned table, a JSON Lines directory and a JSON Lines file.
LOG_FOLDER = "data/output/delta_table"
SNAPSHOT_FOLDER = "data/output/jsonl_file"
ANSWERS_FILE = "data/answers/answers.jsonl"


class Publication:
    """The log, snapshot and answers under one root. Another job may have created the log."""

    def __init__(self, spark: SparkSession, root: str, log_format: str = "parquet"):
        answers_dir, _, self._answers_name = f"{root}/{ANSWERS_FILE}".rpartition("/")
        self.log = ChunkLog(spark, f"{root}/{LOG_FOLDER}", log_format)
        self.snapshot = SnapshotExport(spark, f"{root}/{SNAPSHOT_FOLDER}")
        self.answers = AnswerExport(spark, answers_dir)

    def publish_records(self, records: DataFrame, batch: Batch | None = None) -> None:
        """Append the records to the log, and rebuild the snapshot from the full log."""
        self.log.append(records, batch)
        self.snapshot.export(newest_per_id(self.log.read()), batch)

    def publish_answers(
        self,
        questions: DataFrame,
        index: DataFrame,
        model: Embedder,
        time: datetime | None = None,
    ) -> None:
        """Overwrite the answers file with each question's nearest passages."""
        hits = search.search_passages(
            search.questions_to_queries(questions, model), index
        )
        self.answers.export_file(
            assemble_answers(questions, hits, as_utc(time)), self._answers_name
        )
