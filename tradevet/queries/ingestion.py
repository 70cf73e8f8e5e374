"""Reports on the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tradevet.plans import archive, lineage, staging
from tradevet.sources.feeds import TRADE_FEED
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables


def ingested_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed staged records of all trade files, each with its source file."""
    store = TableStore.temporary(spark)
    staging.load_staging(Tables(spark, data_dir).delivered_files, store, [TRADE_FEED])
    return store.read(TRADE_FEED.table).drop("record_no")


def staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared schema and column completeness of the three staging tables."""
    store = TableStore.temporary(spark)
    staging.create_missing_tables(store)
    staging.load_staging(Tables(spark, data_dir).delivered_files, store)
    return staging.describe_columns(store)


def staged_totals(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Return each staging table's control totals after repeated loads, which must be idempotent."""
    store = TableStore.temporary(spark)
    for _ in range(loads):
        staging.load_staging(Tables(spark, data_dir).delivered_files, store)
    return staging.describe_staging(store)


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's size and hash, and the earlier file it duplicates, if any."""
    store = TableStore.temporary(spark)
    archive.archive_files(Tables(spark, data_dir).delivered_files, store)
    manifest = store.read(archive.MANIFEST)
    return manifest.select(
        "file_id", "size_bytes", "sha256", "first_file_id", "is_resend"
    )


def trade_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each cleaned trade: its source file and record."""
    store = TableStore.temporary(spark)
    lineage_df = lineage.trace_trades(Tables(spark, data_dir).delivered_files, store)
    return lineage_df.select(
        "trade_id", *lineage.LINEAGE_COLUMNS, "records_seen", "files_seen"
    )
