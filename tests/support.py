"""Helpers for building small test inputs and comparing results."""

import json
import math
import zlib
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagework.sources.stored import StoredTable

NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def record(
    source="a.pdf", number=0, chunk="text", time=NOON, vector=(1.0, 0.0), **changes
) -> dict:
    """Build a valid log record, then apply the field overrides in ``changes``."""
    metadata = {
        "source": source,
        "chunk_index": number,
        "title": "title",
        "chunk_size": None if chunk is None else len(chunk),
    }
    return {
        "id": f"{source}_chunk_{number}",
        "chunk": chunk,
        "metadata": metadata,
        "processed_at": time,
        "processed_dt": time and time.date().isoformat(),
        "embeddings": None if vector is None else list(vector),
    } | changes


def entry(*args, **changes) -> dict:
    """Build an index entry from the same arguments as ``record``."""
    fields = record(*args, **changes)
    return {name: fields[name] for name in ("id", "chunk", "metadata", "embeddings")}


def make_pdf(*pages: bytes, compress: bool = False) -> bytes:
    """Build a PDF stub with one content stream per page and only the parts the readers need."""
    objects = b""
    stream_filter = b" /Filter /FlateDecode" if compress else b""
    for object_id, page in enumerate(pages, start=1):
        data = zlib.compress(page) if compress else page
        objects += b"%d 0 obj\n<< /Length %d%b >>\n" % (
            object_id,
            len(data),
            stream_filter,
        )
        objects += b"stream\n%b\nendstream\nendobj\n" % data
    return b"%PDF-1.4\n" + objects + b"%%EOF\n"


def tagged(tag: str, *strings: bytes) -> bytes:
    """Build a PDF marked-content block that displays ``strings``, which must already be escaped."""
    text_operators = b" T*\n".join(b"(%b) Tj" % string for string in strings)
    return b"/%b BMC\nBT /F1 9 Tf 12 TL 50 700 Td\n%b\nET\nEMC\n" % (
        tag.encode(),
        text_operators,
    )


def make_tracked_text_factory():
    """Return a string factory for tracking memory retention in Spark tasks.

    Each string's value is the number of live instances at its creation, including itself.
    """

    class TrackedText(str):
        alive = 0

        def __del__(self):
            TrackedText.alive -= 1

    def make_text() -> str:
        TrackedText.alive += 1
        return TrackedText(TrackedText.alive)

    return make_text


def make_dummy_files(spark: SparkSession, count: int, size: int) -> DataFrame:
    """Build a single-partition DataFrame of dummy files, each with ``size`` identical bytes."""
    path = F.format_string("%d.pdf", "id")
    content = F.repeat(F.lit("x"), size).cast("binary")
    return spark.range(count, numPartitions=1).select(
        path.alias("path"), content.alias("content")
    )


def make_result_fixture(*queries):
    """Parametrize a test so that it receives the ``result`` of each query."""
    return pytest.mark.parametrize("query", queries)


def create_df(schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples or dicts."""
    row_type = StructType.fromDDL(schema)
    values = pa.array(rows, pa.struct(to_arrow_schema(row_type)))
    return SparkSession.active().createDataFrame(
        pa.Table.from_struct_array(values), row_type
    )


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by value, with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_data_files(stored_table: StoredTable) -> list[Path]:
    """List the table's files that are visible to readers, skipping ``.`` and ``_`` prefixes."""
    table_dir = Path(stored_table.location.removeprefix("file:"))
    paths = [*table_dir.glob("[!._]*"), *table_dir.glob("[!._]*/[!._]*")]
    return sorted(path for path in paths if path.is_file())


def read_stored_lines(stored_table: StoredTable) -> list[str]:
    return [
        line
        for file in list_data_files(stored_table)
        for line in file.read_text().split("\n")[:-1]
    ]


def inject_write_failures(stored_table: StoredTable):
    """Return a patch that, while active, fails any task that writes rows to the table."""
    original_save = StoredTable._save

    def save_or_fail(target: StoredTable, df: DataFrame, *args, **kwargs) -> None:
        if target.location != stored_table.location:
            return original_save(target, df, *args, **kwargs)
        failing_df = df.where(F.when(F.rand() < 2, F.raise_error("doomed")).isNull())
        with pytest.raises(Exception, match="doomed"):
            original_save(target, failing_df, *args, **kwargs)
        raise OSError("the storage went away")

    return patch.object(StoredTable, "_save", save_or_fail)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, treating NaNs as equal and rounding to nine decimals."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_for_comparison,
                rows if isinstance(rows, list) else collect_dicts(rows),
            )
        )
        for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_for_comparison(value[name])) for name in sorted(value)
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def capture_spark_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its Spark events, logged to ``log_dir``, which must not exist yet."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()]


def get_task_metrics(events: list[dict], group: str, metric: str) -> list[int]:
    """Return the value of the given metric for each task in an event log."""
    return [
        event["Task Metrics"][group][metric]
        for event in events
        if "Task Metrics" in event
    ]


def count_rows_read(events: list[dict]) -> int:
    return sum(get_task_metrics(events, "Input Metrics", "Records Read"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
