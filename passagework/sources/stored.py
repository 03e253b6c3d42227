"""File-based output tables, readable by any Spark job that knows their format and schema.

Metadata is stored with the data under underscore-prefixed names, which readers ignore: a commit
marker in ``_batches/`` for each exactly-once batch, and table properties in ``_notes.json``.

A failed write leaves existing rows intact. As with any file-based table, concurrent writers are
not supported, and DataFrames read before an overwrite must be read again.
"""

import json
from collections.abc import Callable, Collection, Mapping
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.operators.skew import bloom_filter_num_words, split_by_bloom_filter
from passagework.sources.filesystem import Folder, escape_glob
from passagework.sources.scratch import Scratch

# Spark's directory name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE = "_notes.json"

# Formats whose tables consist only of data files, so a write can be committed by moving them.
FILE_FORMATS = ("parquet", "orc", "json", "avro")

Transform = Callable[[DataFrame], DataFrame]

# Maps each affected bucket ID to the number of input keys that hash to it.
AffectedBuckets = Mapping[int, int]


class Batch(NamedTuple):
    """Identifies a batch of rows to write, such as a run or a micro-batch."""

    writer: str
    sequence: int = 0

    @property
    def marker(self) -> str:
        return f"_batches/{quote(self.writer, safe='')}-{self.sequence}"


class StoredTable:
    """A file-based table, created on first write or by another job.

    If ``schema`` is omitted, it is inferred from the data files. ``properties`` are table-level
    values such as the vector dimension; a mismatch with the stored values raises an error. Writes
    given a ``batch`` are idempotent: an already committed batch is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        properties: Mapping[str, Any] | None = None,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.location
        self._spare = f"_{self._root.name}.previous"
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = partition_by
        self._format = file_format
        self._options = dict(options or {})
        self._properties = dict(properties or {})
        for name, value in self._properties.items():
            if (stored := self.notes().get(name, value)) != value:
                raise ValueError(
                    f"{self.location} has the {name} {stored}, not {value}"
                )

    def exists(self) -> bool:
        return any(map(self._root.exists, ("_SUCCESS", "_batches"))) or bool(
            self._root.contents()
        )

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is committed, first finishing a failed writer's file moves."""
        self._root.parent().finish_swap(self._spare, self._root.name)
        if batch is None or not self._root.exists(batch.marker):
            return False
        self._move_in(batch)
        return True

    def notes(self) -> dict[str, Any]:
        return (
            json.loads(self._root.read_text(_METADATA_FILE))
            if self._root.exists(_METADATA_FILE)
            else {}
        )

    def note(self, **updates: Any) -> None:
        """Merge small key-value pairs into the table metadata."""
        if updates and (metadata := self.notes()) != metadata | updates:
            self._root.write_text(_METADATA_FILE, json.dumps(metadata | updates))

    def read(self) -> DataFrame:
        """Read the current rows. A missing table with a known schema reads as empty."""
        return self._scan().select(self._schema.names)

    def append(
        self, df: DataFrame, batch: Batch | None = None, one_partition: bool = False
    ) -> None:
        """Append rows. If they all share a partition, set ``one_partition`` to avoid a shuffle."""
        df = self._prepared(df, gather=not one_partition)
        if batch is None:
            self._save(df, self.location, "append")
        elif not self.holds(batch):
            with Scratch(self.spark, self.location) as staging_dir:
                self._save(df, staging_dir.path("rows"), "append")
                # Rename the staged directory to the marker, so data and marker commit together.
                self._root.move(f"{staging_dir.name}/rows", batch.marker)
            self._move_in(batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, which may itself be read from this table."""
        self._schema = self._schema or df.schema
        self.rewrite(lambda _: df, batch)

    def rewrite(self, transform: Transform, batch: Batch | None = None) -> None:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        if self.holds(batch):
            return
        contents = self._root.contents()
        df = self._prepared(transform(self.read()))
        if self._is_partitioned():
            self._overwrite_partitions(df, contents, batch)
        else:
            self._publish(df, contents, batch)

    def read_partitions(self, values: Collection[str | int | None]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        partition_col = F.col(self._partition_by)
        in_values = partition_col.isin([value for value in values if value is not None])
        predicate = in_values | partition_col.isNull() if None in values else in_values
        return self._scan().filter(predicate).select(self._schema.names)

    def rewrite_partitions(
        self,
        values: Collection[str | int | None],
        transform: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Like ``rewrite``, but only for the given partitions. Other partitions are untouched."""
        if self.holds(batch):
            return
        names = {_NULL_PARTITION if value is None else str(value) for value in values}
        partition_dirs = [
            d for d in self._root.contents() if unquote(d.partition("=")[2]) in names
        ]
        df = self._prepared(transform(self.read_partitions(values)))
        self._overwrite_partitions(df, partition_dirs, batch)

    def _move_in(self, batch: Batch) -> None:
        """Move a batch's files from its marker into the table, prefixed to sort in batch order."""
        self._root.move_contents(batch.marker, "", f"{batch.sequence:08d}-")

    def _is_partitioned(self) -> bool:
        prefix = f"{self._partition_by}="
        return bool(self._partition_by) and all(
            n.startswith(prefix) for n in self._root.contents()
        )

    def _scan(self) -> DataFrame:
        if self._root.contents():
            reader = self.spark.read.options(**self._options)
            df = reader.load(escape_glob(self.location), self._format, self._schema)
            self._schema = self._schema or df.schema
            return df
        if self._schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self._placed(self.spark.range(0).select(*null_cols).limit(0))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with its partition column. Subclasses override this to derive it."""
        return df

    def _prepared(self, df: DataFrame, gather: bool = True) -> DataFrame:
        if self._schema is None:
            self._schema = (self._scan() if self._root.contents() else df).schema
        if sorted(df.dtypes) != sorted(
            (f.name, f.dataType.simpleString()) for f in self._schema
        ):
            raise ValueError(
                f"{self.location} has the schema {self._schema.simpleString()}, "
                f"not {df.schema.simpleString()}"
            )
        self.note(**self._properties)
        df = self._placed(df.select(self._schema.names))
        # Rebalance by the partition column to avoid small files while splitting skewed partitions.
        return (
            df.hint("rebalance", self._partition_by)
            if self._partition_by and gather
            else df
        )

    def _save(self, df: DataFrame, location: str, mode: str, **options: str) -> None:
        partition_by = self._partition_by if self._partition_by in df.columns else None
        writer = df.write.options(**self._options, **options)
        writer.save(location, self._format, mode, partition_by)

    def _overwrite_partitions(
        self, df: DataFrame, partition_dirs: list[str], batch: Batch | None
    ) -> None:
        """Run a dynamic partition overwrite, then truncate ``partition_dirs`` that got no rows.

        Spark replaces only the partitions present in ``df``, after all of them are written.
        """
        if not self._is_partitioned():
            raise ValueError(
                f"{self.location} is not partitioned by {self._partition_by}"
            )
        sentinels = {
            name: files[0]
            for name in partition_dirs
            if (files := self._root.contents(name))
        }
        self._save(df, self.location, "overwrite", partitionOverwriteMode="dynamic")
        for name, file in sentinels.items():
            if self._root.exists(f"{name}/{file}"):
                empty_df = df.drop(self._partition_by).limit(0)
                self._save(empty_df, self._root.path(name), "overwrite")
        self._root.write_text(f"{batch.marker}/_SUCCESS" if batch else "_SUCCESS", "")

    def _publish(
        self,
        df: DataFrame,
        contents: list[str],
        batch: Batch | None,
        file_name: str = "",
    ) -> None:
        """Write to a sibling staging directory, then swap it with the table directory.

        The staging directory then holds the previous version until the next publish overwrites it.
        """
        if unexpected := [name for name in contents if f".{self._format}" not in name]:
            raise FileExistsError(
                f"{self.location} holds more than a table, such as {unexpected[0]}"
            )
        parent = self._root.parent()
        staging_dir = Folder(self.spark, parent.path(self._spare))
        self._save(
            df, staging_dir.location, "overwrite", partitionOverwriteMode="static"
        )
        if file_name:
            staging_dir.move(*staging_dir.contents(), file_name)
        if metadata := self.notes():
            staging_dir.write_text(_METADATA_FILE, json.dumps(metadata))
        if batch:
            staging_dir.write_text(f"{batch.marker}/_SUCCESS", "")
        if self._root.contents() != contents:
            raise FileExistsError(
                f"another job has written to {self.location} meanwhile"
            )
        parent.swap(self._spare, self._root.name)


class KeyedTable(StoredTable):
    """A hash-bucketed table where an upsert replaces all existing rows for each incoming key.

    Rows are partitioned into ``bucket=N`` directories by a hash of ``locality``, an expression on
    the key that should be equal for keys updated together. An upsert rewrites only the affected
    buckets. ``buckets`` is fixed on first write and defaults to the session's shuffle partitions.

    Callers that already know the ``affected`` buckets can pass them to avoid a scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        key: str,
        locality: Column | None = None,
        buckets: int | None = None,
        properties: Mapping[str, Any] | None = None,
    ):
        super().__init__(
            spark, location, schema, partition_by="bucket", properties=properties
        )
        self._key = key
        self.locality = F.col(key) if locality is None else locality
        self._new_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def buckets(self) -> int:
        return self.notes().get("buckets", self._new_buckets)

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket ID."""
        return F.pmod(F.xxhash64(self.locality), self.buckets())

    def touched(self, keys: DataFrame) -> AffectedBuckets:
        """Count the given keys per bucket."""
        return dict(self._placed(keys).groupBy("bucket").count().collect())

    def lookup(
        self,
        keys: DataFrame,
        affected: AffectedBuckets | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Return the stored rows that match ``keys``.

        With ``exact=False`` the result may include Bloom filter false positives, which suits
        callers that join it to their keys anyway.
        """
        affected = self.touched(keys) if affected is None else affected
        existing = (
            self.read_partitions(affected) if self._is_partitioned() else self.read()
        )
        candidates, _ = self._split(existing, keys, affected)
        return (
            candidates.join(keys.select(self._key), self._key, "left_semi")
            if exact
            else candidates
        )

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        affected: AffectedBuckets | None = None,
    ) -> None:
        """Insert or replace rows by key. ``df`` is evaluated several times, so stage it first."""
        self._change(df, lambda retained: retained.unionByName(df), batch, affected)

    def delete(self, keys: DataFrame) -> None:
        self._change(keys, lambda retained: retained)

    def _change(
        self,
        keys: DataFrame,
        finalize: Transform,
        batch: Batch | None = None,
        affected: AffectedBuckets | None = None,
    ) -> None:
        def apply_changes(existing: DataFrame) -> DataFrame:
            candidates, unmatched = self._split(existing, keys, affected)
            false_positives = candidates.join(
                keys.select(self._key), self._key, "left_anti"
            )
            return finalize(unmatched.unionByName(false_positives))

        affected = self.touched(keys) if affected is None else affected
        if self._is_partitioned():
            self.rewrite_partitions(affected, apply_changes, batch)
        else:
            # Another job wrote this table unbucketed. A full rewrite migrates it to buckets.
            self.rewrite(apply_changes, batch)

    def _split(
        self, existing: DataFrame, keys: DataFrame, affected: AffectedBuckets
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible key matches and definite non-matches, which skip the join."""
        return split_by_bloom_filter(
            existing, keys, [self._key], bloom_filter_num_words(sum(affected.values()))
        )

    def _prepared(self, df: DataFrame, gather: bool = True) -> DataFrame:
        self.note(buckets=self.buckets())
        return super()._prepared(df, gather)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self.bucket())
