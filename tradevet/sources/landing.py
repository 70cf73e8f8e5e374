"""The landing zone where source systems drop files, at any depth under ``<feed>/``.

Every file is accounted for. Spark's reader skips empty files, names starting with a dot or an
underscore, and files too large for one binary value, so a directory listing is used to find those.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tradevet.functions.logic import first_matching_label
from tradevet.sources.deliveries import SKIP_REASON
from tradevet.sources.files import FileEntry, Location, file_stream_options

MAX_FILE_BYTES = 2_000_000_000

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_LISTING_SCHEMA = pa.schema(
    zip(FileEntry._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()])
)


@dataclass(frozen=True)
class LandingFolder:
    """Reader that exposes landed files as a delivered-files table, with raw bytes in ``content``.

    A file's ID is a hash of its path and modification time. ``SKIP_REASON`` explains why a file
    should not be loaded, and ``content`` is null if the file could not be read.
    """

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        """Return all files currently in the landing folder."""
        return self._readable(self.spark.read).unionByName(self.passed_over())

    def stream(self) -> DataFrame:
        """Stream files as they land, regardless of age, except empty, hidden and oversized ones."""
        return self._readable(self.spark.readStream.options(**file_stream_options()))

    def passed_over(self) -> DataFrame:
        """Return the empty, hidden and oversized files currently in the landing folder."""
        root = Location(self.spark, self.folder)
        entries = [
            entry._asdict()
            for entry in root.walk()
            if entry.is_hidden or not 0 < entry.length <= MAX_FILE_BYTES
        ]
        listing = pa.Table.from_pylist(entries, _LISTING_SCHEMA)
        is_empty = (F.col("length") == 0) & ~F.col("is_hidden")
        return self._as_deliveries(
            self.spark.createDataFrame(listing).withColumns(
                {
                    "modificationTime": F.timestamp_millis("modified_ms"),
                    "content": F.when(is_empty, F.lit(b"")),
                }
            )
        )

    def _readable(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = binary_reader.load(self.folder, recursiveFileLookup=True)
        readable_df = files_df.filter(F.col("length").between(1, MAX_FILE_BYTES))
        return self._as_deliveries(readable_df.withColumn("is_hidden", F.lit(False)))

    def _as_deliveries(self, files: DataFrame) -> DataFrame:
        root = Location(self.spark, self.folder).full_path()
        path_parts = F.split(F.substr("path", F.lit(len(root) + 2)), "/", 2)
        skip_conditions = {
            "TOO_LARGE": F.col("length") > MAX_FILE_BYTES,
            "HIDDEN_NAME": F.col("is_hidden"),
            "NOT_CSV": ~F.lower("path").endswith(".csv"),
        }
        return files.select(
            F.xxhash64("path", "modificationTime").alias("file_id"),
            F.when(F.size(path_parts) > 1, path_parts[0]).alias("feed"),
            F.element_at(path_parts, -1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
            "content",
            first_matching_label(skip_conditions).alias(SKIP_REASON),
        )
