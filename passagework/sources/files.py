"""Read and write document files in a folder tree."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.sources.filesystem import Folder, escape_glob

DEFAULT_EXTENSIONS = ("pdf", "txt")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Hadoop's lookup of the checksum file for a local file fails if the name contains a colon.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_folder(
    spark: SparkSession, folder: str, extensions: Iterable[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Read the folder recursively into one ``(path, modified_at, content)`` row per document.

    Extensions are case-insensitive. Empty files are skipped, as are files and folders whose
    names start with ``_`` or ``.``. ``folder`` may also be the path of a single file.
    """
    return _scan(spark, spark.read, folder, extensions)


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    extensions: Iterable[str] = DEFAULT_EXTENSIONS,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Like ``read_folder``, but stream files as they arrive in the folder."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the latest one it has seen.
    return _scan(spark, reader.option("maxFileAge", "36500d"), folder, extensions)


def _scan(
    spark: SparkSession, reader, folder: str, extensions: Iterable[str]
) -> DataFrame:
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"the document folder {folder} does not exist")
    ext_globs = (
        "".join(f"[{c.lower()}{c.upper()}]" for c in ext) for ext in extensions
    )
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{{{','.join(ext_globs)}}}"
    )
    files = reader.options(**_NO_LOCAL_CHECKSUMS).load(
        escape_glob(folder), "binaryFile", _BINARY_FILE_SCHEMA
    )
    # Spark's built-in hidden file filter misses some names, such as "_a=b.pdf".
    is_hidden = F.substr("path", F.lit(len(root.location) + 1)).rlike("/[_.]")
    visible_files = files.filter(~is_hidden)
    return visible_files.select(
        "path", F.col("modificationTime").alias("modified_at"), "content"
    )


def read_file_contents(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``content`` for each ``path`` from ``read_folder``; null if the file no longer exists.

    Spark's reader opens every file before a join can filter it out; this opens only listed files.
    """
    root = Folder(listing.sparkSession, folder).location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(_to_arrow_uri(root))
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                try:
                    with fs.open_input_file(
                        base_path + path.removeprefix(root)
                    ) as file:
                        content = file.read()
                except FileNotFoundError:
                    content = None
                yield batch.slice(i, 1).append_column(
                    "content", pa.array([content], pa.binary())
                )

    # The listing is small but each row is a file read, so repartition to parallelize the I/O.
    num_partitions = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"{listing.schema.toNullable().toDDL()}, content binary"
    return listing.repartition(num_partitions, "path").mapInArrow(
        read_partition, schema
    )


def _to_arrow_uri(location: str) -> str:
    return location.removeprefix("file:").replace("s3a://", "s3://", 1)


def write_folder(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its relative ``path`` in a new folder; return the file count.

    Writes run on the executors and are idempotent under task retries. Rows with null content
    are skipped. Path traversal (a ``..`` segment) fails the job.
    """
    root = Folder(files.sparkSession, folder)
    root.create()
    root_uri = _to_arrow_uri(root.location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"the path {path!r} leads out of the folder")
                target = f"{base_path}/{path}"
                fs.create_dir(target.rpartition("/")[0])
                with fs.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    files_to_write = files.filter(F.col("content").isNotNull()).select(
        "path", "content"
    )
    return (
        files_to_write.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
