"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from copy import copy

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed with the session's Hadoop configuration. Methods take relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(location)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._files.makeQualified(root).toString()

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def parent(self) -> "Folder":
        parent = copy(self)
        parent.location = self.location.rpartition("/")[0]
        return parent

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        """Create the folder. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.location} exists already")
        self._files.mkdirs(self._at(""))

    def names(self, name: str = "") -> list[str]:
        """List the names of a subfolder's direct children, sorted."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def contents(self, name: str = "") -> list[str]:
        """List a subfolder's non-hidden entries, or return an empty list if it does not exist."""
        entries = self.names(name) if self.exists(name) else []
        return [entry for entry in entries if not entry.startswith(("_", "."))]

    def file_sizes(self, name: str, at_most: int) -> list[int]:
        """Return the sizes in bytes of the first ``at_most`` data files at or under ``name``."""
        sizes: list[int] = []
        statuses = self._files.listFiles(self._at(name), True)
        while len(sizes) < at_most and statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                sizes.append(status.getLen())
        return sizes

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_over(temp_name, name)

    def move_over(self, src: str, dst: str) -> None:
        """Rename a file, overwriting ``dst``. Atomic where the file system supports it."""
        dst_path = self._at(dst)
        if not self._files.exists(dst_path):
            return self.move(src, dst)
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._at(src), dst_path, options)

    def move_contents(self, src: str, dst: str, prefix: str) -> None:
        """Recursively move non-hidden files from ``src`` to ``dst``, prefixing each file name."""
        for entry in self.contents(src):
            if self._files.getFileStatus(self._at(f"{src}/{entry}")).isDirectory():
                self.move_contents(f"{src}/{entry}", f"{dst}/{entry}", prefix)
            else:
                self.move(f"{src}/{entry}", f"{dst}/{prefix}{entry}")

    def swap(self, name: str, other: str) -> None:
        """Swap two subfolders by renaming them. ``other`` does not have to exist."""
        if not self.exists(other):
            return self.move(name, other)
        self.move(other, f"{name}.swapping")
        self.finish_swap(name, other)

    def finish_swap(self, name: str, other: str) -> None:
        """Complete the remaining renames of an in-progress swap, if any."""
        if self.exists(f"{name}.swapping"):
            if self.exists(name):
                self.move(name, other)
            self.move(f"{name}.swapping", name)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or subfolder. Raise ``FileExistsError`` if ``dst`` already exists."""
        dst_path = self._at(dst)
        if self._files.exists(dst_path):
            raise FileExistsError(self.path(dst))
        if not self._files.exists(dst_path.getParent()):
            self._files.mkdirs(dst_path.getParent())
        if not self._files.rename(self._at(src), dst_path):
            raise OSError(f"could not create {self.path(dst)}")

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
