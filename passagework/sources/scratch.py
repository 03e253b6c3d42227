"""Staging of intermediate tables on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from passagework.sources.filesystem import Folder, escape_glob

_workspace: ContextVar[ExitStack | None] = ContextVar("workspace", default=None)

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 19,
    "parquet.page.size.row.check.min": 1,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="passagework-"))
    return sc.getCheckpointDir()


@contextmanager
def workspace() -> Iterator[None]:
    """Delete all scratch directories created inside the block when it exits.

    Long-running applications should wrap each job in a workspace and consume the job's DataFrames
    before it exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_workspace.reset, _workspace.set(cleanup_stack))
        yield


class Scratch(Folder):
    """A temporary directory under the checkpoint directory, or hidden under ``table_location``.

    As a context manager, it is deleted on exit. Otherwise, DataFrames returned to the caller may
    still read from it, so it is kept until the enclosing ``workspace`` exits or, if there is none,
    until the application ends.
    """

    def __init__(self, spark: SparkSession, table_location: str | None = None):
        prefix = (
            f"{table_location}/_draft"
            if table_location
            else f"{get_checkpoint_dir(spark)}/passagework"
        )
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._at(""))
        if cleanup_stack := _workspace.get():
            cleanup_stack.push(self)

    def stage(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, giving the planner size statistics.

        A task decodes thousands of rows at a time regardless of their size, unless the row group
        ends first. Set ``large_rows`` for data such as long arrays to write small row groups.
        """
        path = self.path(f"stage-{uuid.uuid4().hex}")
        df.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(
            path
        )
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def stage_by(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Like ``stage``, but partition by ``partition_col`` to enable partition pruning."""
        path = self.path(f"stage-{uuid.uuid4().hex}")
        df.write.parquet(path, partitionBy=partition_col)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def close(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._at(""), True)
        self._files.cancelDeleteOnExit(self._at(""))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()


def stage(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Stage a DataFrame that must remain readable after the calling operator returns."""
    return Scratch(df.sparkSession).stage(df, large_rows)
