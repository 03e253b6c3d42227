"""End-to-end pipeline: ingest documents, refresh the snapshot and index, and answer questions."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from passagework.functions.times import as_utc, to_iso_string
from passagework.operators.search import DEFAULT_TOP_K
from passagework.plans.answering import answer
from passagework.plans.ingest import IngestSettings, load_files
from passagework.plans.refresh import RefreshCounts, refresh
from passagework.sources.collection import Collection, Locations
from passagework.sources.scratch import Scratch
from passagework.sources.stored import Batch


@dataclass(frozen=True)
class RunReport:
    """Results of one run attempt. A field is None if its step was skipped or not reached."""

    appended: int | None = None
    refreshed: RefreshCounts | None = None
    hits: DataFrame | None = None


def run(
    documents: DataFrame | str,
    questions: DataFrame,
    locations: Locations | str,
    settings: IngestSettings,
    time: datetime | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    single_file: bool = False,
    stop_after: Literal["log", "index"] | None = None,
) -> RunReport:
    """Run the full pipeline on a directory of documents or a table of ``(path, content)`` rows.

    A run is identified by its ``time``, and every table stores a marker for each committed run.
    Rerunning with the same time is idempotent: completed steps are skipped, and no record is lost
    or logged twice. The report's hits are valid only while the enclosing ``workspace`` is open.
    """
    time = as_utc(time)
    batch = Batch(f"run at {to_iso_string(time)}")
    spark = questions.sparkSession
    collection = Collection(spark, locations, settings.model.dimension)
    appended_count = refresh_counts = hits = None

    if not collection.log.holds(batch):
        with Scratch(spark) as scratch:
            appended_count = load_files(
                documents, collection, settings, scratch, time, batch
            ).count()
    if stop_after == "log":
        return RunReport(appended_count)

    refresh_outputs = (
        collection.index,
        collection.snapshot,
        collection.rejected_records,
    )
    if not all(table.holds(batch) for table in refresh_outputs):
        refresh_counts = refresh(
            collection.log.read(), collection, batch, single_file, time
        )
    if stop_after == "index":
        return RunReport(appended_count, refresh_counts)

    if not collection.answers.holds(batch):
        hits = answer(
            questions,
            collection.index.read(),
            settings.model,
            collection.answers,
            Scratch(spark),
            time,
            k=k,
            batch=batch,
            single_file=single_file,
        )
    return RunReport(appended_count, refresh_counts, hits)
