"""Stored tables that make up a document collection."""

from dataclasses import MISSING, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import schemas
from passagework.sources.scratch import Scratch
from passagework.sources.stored import Batch, KeyedTable, StoredTable

# Spark's default JSON timestamp format truncates to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class ChunkLog(StoredTable):
    """Chunk records from all runs, partitioned by day on ``processed_dt``."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        super().__init__(
            spark,
            location,
            schemas.LOG,
            partition_by="processed_dt",
            file_format=file_format,
            options=_JSON_TIMESTAMP_OPTIONS,
        )


class VectorIndex(KeyedTable):
    """Fixed-dimension vector index with one entry per chunk id.

    Writes expect one row per id with a valid vector; the jobs in ``plans.refresh`` produce these
    from arbitrary records. Chunks are bucketed by document, so loading one rewrites only its bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dimension: int,
        buckets: int | None = None,
    ):
        super().__init__(
            spark,
            location,
            schemas.INDEX,
            key="id",
            locality=F.substring_index("id", "_chunk_", 1),
            buckets=buckets,
            properties={"dimension": dimension},
        )
        self.dimension = dimension

    def require_dimension(self, dimension: int) -> None:
        """Raise ``ValueError`` if ``dimension`` does not match the index dimension."""
        if dimension != self.dimension:
            raise ValueError(
                f"{self.location} has the dimension {self.dimension}, not {dimension}"
            )


class _JsonLinesExport(StoredTable):
    """Folder of UTF-8 JSON Lines files, overwritten by each export."""

    def _export(self, df: DataFrame, batch: Batch | None, file_name: str = "") -> None:
        if not self.holds(batch):
            self._publish(self._prepared(df), self._root.contents(), batch, file_name)


class SnapshotExport(_JsonLinesExport):
    """Lossless export of the latest record for each chunk."""

    def __init__(self, spark: SparkSession, location: str):
        schema = schemas.SNAPSHOT
        super().__init__(
            spark, location, schema, file_format="json", options=_JSON_TIMESTAMP_OPTIONS
        )

    def export(
        self, records: DataFrame, batch: Batch | None = None, single_file: bool = False
    ) -> None:
        """Replace the snapshot. A ``single_file``, ``snapshot.jsonl``, is written by one task."""
        if single_file:
            self._export(records.repartition(1), batch, "snapshot.jsonl")
        else:
            self._export(records, batch)


class AnswerExport(_JsonLinesExport):
    """JSON Lines export of answers that preserves null fields."""

    def __init__(self, spark: SparkSession, location: str):
        options = {"ignoreNullFields": "false"}
        super().__init__(
            spark, location, schemas.ANSWERS, file_format="json", options=options
        )

    def export(
        self,
        answers: DataFrame,
        batch: Batch | None = None,
        single_file: bool = False,
        overwrite: bool = True,
    ) -> None:
        """Overwrite the answers, sorted by ``query_id`` when the files are read in name order.

        With ``single_file``, the output is ``answers.jsonl``. If ``overwrite`` is false, any
        existing file in the folder fails the export, even one from another writer.
        """
        if not overwrite and self.exists() and not self.holds(batch):
            raise FileExistsError(
                f"{self.location} holds answers, and overwriting is off"
            )
        if single_file:
            self._export(_sort_in_single_partition(answers), batch, "answers.jsonl")
        else:
            self._export(answers.orderBy("query_id").drop("query_id"), batch)

    def export_file(self, answers: DataFrame, file_name: str) -> None:
        """Overwrite ``file_name`` in the folder, leaving other files unchanged."""
        with Scratch(self.spark, self.location) as staging:
            self._save(
                self._prepared(_sort_in_single_partition(answers)),
                staging.path("rows"),
                "append",
            )
            (part_file,) = staging.contents("rows")
            self._root.move_over(f"{staging.name}/rows/{part_file}", file_name)


def _sort_in_single_partition(answers: DataFrame) -> DataFrame:
    return answers.repartition(1).sortWithinPartitions("query_id").drop("query_id")


@dataclass(frozen=True)
class Locations:
    """Storage paths of a collection's tables, which may span folders and file systems.

    ``index_buckets`` applies only when the index is created; aim for about 1 GB per bucket.
    """

    log: str
    index: str
    snapshot: str
    answers: str
    rejected_files: str
    rejected_records: str
    log_format: str = "parquet"
    index_buckets: int | None = None

    @classmethod
    def under(cls, folder: str, **layout_options) -> "Locations":
        """Build locations with one subfolder of ``folder`` per table, named after the table."""
        return cls(*(f"{folder}/{table}" for table in _TABLE_NAMES), **layout_options)


_TABLE_NAMES = [field.name for field in fields(Locations) if field.default is MISSING]


class Collection:
    """A collection's log, index, exports and reject tables. Missing tables read as empty."""

    def __init__(self, spark: SparkSession, locations: Locations | str, dimension: int):
        if isinstance(locations, str):
            locations = Locations.under(locations)
        self.spark = spark
        self.locations = locations
        self.log = ChunkLog(spark, locations.log, locations.log_format)
        self.index = VectorIndex(
            spark, locations.index, dimension, locations.index_buckets
        )
        self.snapshot = SnapshotExport(spark, locations.snapshot)
        self.answers = AnswerExport(spark, locations.answers)
        self.rejected_files = StoredTable(
            spark, locations.rejected_files, schemas.REJECTED_FILES
        )
        self.rejected_records = StoredTable(
            spark, locations.rejected_records, schemas.REJECTED_RECORDS
        )

    def tables(self) -> list[StoredTable]:
        return [getattr(self, table) for table in _TABLE_NAMES]
