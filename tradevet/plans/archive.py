"""Archive a byte-for-byte copy of every delivered file for auditing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.operators.joins import lookup, union_all
from tradevet.plans.staging import SKIPPED_FILES
from tradevet.sources.deliveries import SKIP_REASON, content_sha256
from tradevet.sources.scratch import materialise
from tradevet.sources.store import TableStore

ARCHIVED_FILES = "archived_files"
MANIFEST = "manifest"

_FILE_METADATA_COLUMNS = (
    "file_id",
    "feed",
    "file_name",
    "received_at",
    "size_bytes",
    "sha256",
)


def archive_files(files: DataFrame, store: TableStore) -> bool:
    """Append new files to the archive and return whether there were any.

    File contents are packed into Parquet to avoid storing millions of small objects. The archive
    is append-only. Sizes and hashes are computed from the stored copies. Unreadable files are
    recorded in ``SKIPPED_FILES``.
    """
    processed_files = [
        store.read(table) for table in (MANIFEST, SKIPPED_FILES) if table in store
    ]
    if processed_files:
        files = files.join(
            union_all(df.select("file_id") for df in processed_files), "file_id", "anti"
        )
        if files.isEmpty():
            return False
    existing = (
        [store.read(MANIFEST).select(*_FILE_METADATA_COLUMNS)]
        if MANIFEST in store
        else []
    )
    has_content = F.col("content").isNotNull()
    binary_files = files.filter(has_content).withColumn(
        "content", F.col("content").cast("binary")
    )
    with store.commit() as commit:
        commit.append(SKIPPED_FILES, files.filter(~has_content).drop("content"))
        archived = commit.append(
            ARCHIVED_FILES, binary_files.drop(SKIP_REASON)
        ).withColumns(
            {
                "size_bytes": F.length("content").cast("bigint"),
                "sha256": content_sha256(),
            }
        )
        commit.replace(
            MANIFEST,
            _mark_duplicate_files(
                union_all([archived.select(*_FILE_METADATA_COLUMNS), *existing])
            ),
        )
    return True


def _mark_duplicate_files(manifest: DataFrame) -> DataFrame:
    """Add the ID of the earliest file with the same content hash and flag duplicates as resends."""
    manifest = materialise(manifest)
    first_file_id = F.min(F.struct("received_at", "file_id"))["file_id"]
    originals = manifest.groupBy("sha256").agg(first_file_id.alias("first_file_id"))
    is_resend = F.col("first_file_id") != F.col("file_id")
    return lookup(manifest, originals, ["sha256"]).withColumn("is_resend", is_resend)
