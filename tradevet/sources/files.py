"""Helpers for small control files, such as reports and logs, on Spark's configured file systems."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 8 * 2**30
# Parquet compression codec for tables that hold a full feed or book.
COMPACT_CODEC = "zstd"

_MAX_FILE_AGE = "36500000d"
# Names that Spark's readers ignore. A name like "_key=value" is treated as a partition instead.
_HIDDEN_NAME = re.compile(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$")


class FileEntry(NamedTuple):
    """Metadata for a listed file. It is hidden if Spark ignores its name or a parent folder's."""

    path: str
    length: int
    modified_ms: int
    is_hidden: bool


def file_stream_options(max_files: int | None = None) -> dict[str, str | int]:
    """Return file stream options that limit micro-batch size and never skip old files.

    By default, Spark skips files more than a week older than the newest one, which can drop late
    deliveries. Each batch is limited to ``max_files`` files if given, else to ``MAX_BATCH_BYTES``.
    """
    if max_files:
        return {"maxFileAge": _MAX_FILE_AGE, "maxFilesPerTrigger": max_files}
    return {"maxFileAge": _MAX_FILE_AGE, "maxBytesPerTrigger": MAX_BATCH_BYTES}


class Location:
    """A file or folder on local disk, HDFS or an object store, accessed through Hadoop's API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def _java_class(self, name: str) -> Any:
        return getattr(self._jvm, name)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted non-hidden entry names, or an empty list if it is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def full_path(self) -> str:
        """Return the fully qualified path without a trailing slash, as Spark reports it."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def walk(self) -> Iterator[FileEntry]:
        """Recursively yield every file in this folder, including hidden and empty files."""
        folders = [(self._path, False)]
        while folders:
            folder, is_parent_hidden = folders.pop()
            for status in self._fs.listStatus(folder):
                path = status.getPath().toString()
                is_hidden = is_parent_hidden or _HIDDEN_NAME.search(path) is not None
                if status.isDirectory():
                    folders.append((status.getPath(), is_hidden))
                else:
                    yield FileEntry(
                        path, status.getLen(), status.getModificationTime(), is_hidden
                    )

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: str, *, replace: bool = False) -> None:
        """Rename this path atomically. Fail if the target exists, unless ``replace`` is set."""
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context_class = self._java_class("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(self._fs.getUri(), self._conf)
        destination = Location(self._spark, target)._path
        self._fs.mkdirs(destination.getParent())
        context.rename(self._path, destination, options)

    def read_json(self) -> Any:
        """Read and parse this file as JSON."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any, *, replace: bool = False) -> None:
        """Atomically write a document as strict JSON, so readers never see a partial file."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(document, indent=2, allow_nan=False).encode())
        finally:
            stream.close()
        temp_file.move_to(self._path.toString(), replace=replace)


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under the paths is added, removed or rewritten.

    Only file metadata is read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    file_count, hash_sum = files_df.agg(F.count("*"), F.sum(file_hash)).first()
    return f"{file_count}:{hash_sum}"
