"""Ingest trade files as they land, deduplicating by content hash so each loads exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradevet.plans.staging import MALFORMED_RECORDS, SKIPPED_FILES, append_records
from tradevet.sources.deliveries import content_sha256, screen_files
from tradevet.sources.feeds import TRADE_FEED
from tradevet.sources.landing import LandingFolder
from tradevet.sources.scratch import materialise
from tradevet.sources.store import Commit, TableStore
from tradevet.streaming.runner import add_stored_totals, start_micro_batch_writer

LOADED_CONTENTS = "loaded_contents"

_LISTED_FILES = "listed_files"
_SOURCE_COLUMNS = ("file_id", "feed", "file_name", "received_at", "sha256")


def start_file_ingest(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the records of every trade file with new content, regardless of file name.

    Records retain their source file metadata. Malformed records and skipped files are written to
    separate tables.
    """
    return start_micro_batch_writer(files, output, _load_new_files, interval)


def ingest_landing_folder(
    landing: LandingFolder, output: str, interval: str | None = None
) -> None:
    """Run :func:`start_file_ingest` on a folder until the stream terminates.

    Files that Spark's file source ignores are processed with every batch, and once more after
    termination, since they may not trigger a batch on their own.
    """

    def list_new_ignored_files(store: TableStore) -> DataFrame:
        ignored_files = LandingFolder(store.spark, landing.folder).passed_over()
        if _LISTED_FILES in store:
            ignored_files = ignored_files.join(
                store.read(_LISTED_FILES), "file_id", "anti"
            )
        return ignored_files

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        ignored_files = list_new_ignored_files(commit.store)
        _load_new_files(batch.unionByName(ignored_files), commit)
        commit.append(_LISTED_FILES, ignored_files.select("file_id"))

    start_micro_batch_writer(
        landing.stream(), output, process_batch, interval
    ).awaitTermination()
    store = TableStore(landing.spark, output)
    if not (remaining_files := list_new_ignored_files(store)).isEmpty():
        with store.commit() as commit:
            process_batch(remaining_files.limit(0), commit)


def _load_new_files(batch: DataFrame, commit: Commit) -> None:
    valid_files, skipped_files = screen_files(batch, [TRADE_FEED.name])
    batch_counts = materialise(
        valid_files.groupBy(content_sha256().alias("sha256")).agg(
            F.count("*").alias("deliveries"), F.min("file_id").alias("file_id")
        )
    )
    new_files = batch_counts.select("file_id", "sha256")
    for loaded_hashes in commit.store.matching(LOADED_CONTENTS, batch_counts):
        new_files = new_files.join(loaded_hashes, "sha256", "left_anti")
    append_records(
        commit, valid_files.join(new_files, "file_id"), [TRADE_FEED], _SOURCE_COLUMNS
    )
    commit.append(SKIPPED_FILES, skipped_files)
    total_counts = add_stored_totals(
        commit.store, LOADED_CONTENTS, batch_counts.drop("file_id"), ["sha256"]
    )
    commit.upsert(LOADED_CONTENTS, total_counts, ["sha256"])


def summarise_loaded_contents(store: TableStore) -> DataFrame:
    """Return the number of deliveries, loaded records and malformed records per content hash."""
    metric_tables = {
        "rows_loaded": TRADE_FEED.table,
        "rows_malformed": MALFORMED_RECORDS,
    }
    summary = store.read(LOADED_CONTENTS)
    for metric, table in metric_tables.items():
        counts = store.read(table).groupBy("sha256").agg(F.count("*").alias(metric))
        summary = summary.join(counts, "sha256", "left")
    return summary.fillna(0, subset=list(metric_tables))
