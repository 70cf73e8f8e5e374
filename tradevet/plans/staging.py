"""Load delivered CSV files into staging tables as raw, unmodified strings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import first_matching_label
from tradevet.functions.money import total
from tradevet.functions.parsing import as_amount, as_type
from tradevet.operators.joins import union_all
from tradevet.parallel import run_concurrently
from tradevet.sources.deliveries import parse_records, screen_files
from tradevet.sources.feeds import FEEDS, Feed
from tradevet.sources.fixed_paths import publish_parquet
from tradevet.sources.store import DESTINATION_COLUMN, Commit, TableStore

LOADED_FILES = "loaded_files"
SKIPPED_FILES = "set_aside_files"
MALFORMED_RECORDS = "malformed_records"


def create_missing_tables(store: TableStore, feeds: Sequence[Feed] = FEEDS) -> None:
    """Create an empty staging table for each feed that lacks one. This operation is idempotent."""
    empty_df = store.spark.range(0).select(
        F.col("id").alias("file_id"), F.lit(0).alias("record_no")
    )
    missing_tables = {
        feed.table: empty_df.withColumns(dict.fromkeys(feed.schema.names, F.lit("")))
        for feed in feeds
        if feed.table not in store
    }
    if missing_tables:
        with store.commit() as commit:
            commit.replace_all(missing_tables)


def load_staging(
    files: DataFrame, store: TableStore, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Atomically overwrite the feeds' staging tables with the records from the delivered files.

    Missing tables are created. Every record retains its ``file_id`` and ``record_no``. Malformed
    records are quarantined with their file metadata, and skipped files are logged with a reason.
    """
    loadable_files, skipped_files = screen_files(files, [feed.name for feed in feeds])
    file_listings = {
        LOADED_FILES: loadable_files.drop("content"),
        SKIPPED_FILES: skipped_files,
    }
    with store.commit() as commit:
        for table in (MALFORMED_RECORDS, *(feed.table for feed in feeds)):
            commit.withdraw(table)
        load_records = partial(append_records, commit, loadable_files, feeds)
        run_concurrently(
            store.spark, [load_records, partial(commit.replace_all, file_listings)]
        )


def append_records(
    commit: Commit,
    files: DataFrame,
    feeds: Sequence[Feed],
    source: Sequence[str] = ("file_id",),
) -> None:
    """Parse each file once and append each record to its feed's table or ``MALFORMED_RECORDS``.

    ``source`` lists the file metadata columns to retain on the loaded records.
    """
    table_columns = {
        feed.table: [*source, "record_no", *feed.schema.names] for feed in feeds
    }
    table_columns[MALFORMED_RECORDS] = [
        *files.drop("content").columns,
        "record_no",
        "record",
    ]
    feed_conditions = {feed.table: F.col("feed") == feed.name for feed in feeds}
    destination = first_matching_label(
        {MALFORMED_RECORDS: F.col("record").isNotNull(), **feed_conditions}
    )
    fields = list(dict.fromkeys(name for feed in feeds for name in feed.schema.names))
    commit.append_split(
        parse_records(files, fields).withColumn(DESTINATION_COLUMN, destination),
        table_columns,
    )


def publish_staging(store: TableStore) -> dict[str, str]:
    """Overwrite the Parquet exports of the three staging tables and return their paths."""
    tables = {
        feed.table: store.read(feed.table).select(*feed.schema.names) for feed in FEEDS
    }
    return publish_parquet(tables, store.root)


def describe_columns(store: TableStore, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return each staged column's declared type and its counts of non-null and parseable values."""

    def profile_feed(feed: Feed) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(feed.table).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("declared_type"),
                F.count(field.name).alias("filled"),
                F.count(as_type(field.name, field.dataType)).alias("readable"),
            )
            for field in feed.schema
        ]
        return (
            store.read(feed.table)
            .agg(F.array(*column_stats).alias("all"))
            .select(F.inline("all"))
        )

    return union_all(map(profile_feed, feeds))


def describe_staging(store: TableStore, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Compute control totals for each staging table from the stored data."""
    aggregates = []
    for feed in feeds:
        matches_feed = F.col("feed") == feed.name
        table_name = F.lit(feed.table).alias("table_name")
        null_cells = sum(F.count("*") - F.count(column) for column in feed.schema.names)
        aggregates += [
            store.read(LOADED_FILES).agg(
                table_name, F.count_if(matches_feed).alias("files_read")
            ),
            store.read(MALFORMED_RECORDS).agg(
                table_name, F.count_if(matches_feed).alias("rows_malformed")
            ),
            store.read(feed.table).agg(
                table_name,
                F.count("*").alias("rows_loaded"),
                null_cells.alias("null_cells"),
                total(as_amount(feed.amount_column)).alias("amount_total"),
            ),
        ]
    metrics = (
        "files_read",
        "rows_loaded",
        "rows_malformed",
        "null_cells",
        "amount_total",
    )
    return (
        union_all(aggregates)
        .groupBy("table_name")
        .agg(*[F.max(m).alias(m) for m in metrics])
    )
