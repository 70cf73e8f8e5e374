"""Trace each clean trade back to its source file and record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.operators.cleaning import (
    filter_permitted_instruments,
    preference_key,
    standardise,
)
from tradevet.operators.joins import lookup
from tradevet.plans.staging import LOADED_FILES, load_staging
from tradevet.schemas import TRADE_COLUMNS
from tradevet.sources.deliveries import content_sha256
from tradevet.sources.feeds import TRADE_FEED
from tradevet.sources.store import TableStore

TRACED_TRADES = "traced_trades"
LINEAGE_COLUMNS = ("file_id", "file_name", "received_at", "record_no", "sha256")


def trace_trades(files: DataFrame, store: TableStore) -> DataFrame:
    """Stage the trade files and publish the clean trades with their ``LINEAGE_COLUMNS``.

    Lineage points to the earliest received record that exactly matches the clean trade, so
    resending a file does not change it. ``records_seen`` and ``files_seen`` cover every occurrence
    of the trade, including superseded and duplicate records.
    """
    load_staging(files.withColumn("sha256", content_sha256()), store, [TRADE_FEED])
    loaded_files = store.read(LOADED_FILES)
    arrival_times = loaded_files.select("file_id", "received_at")
    records = lookup(
        standardise(store.read(TRADE_FEED.table)), arrival_times, ["file_id"]
    )
    sort_key = F.struct(
        preference_key().alias("booking"), "received_at", "file_id", "record_no"
    )
    deduplicated = (
        records.groupBy("trade_id", "file_id")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("records"))
        .groupBy("trade_id")
        .agg(
            F.min("best").alias("best"),
            F.sum("records").alias("records_seen"),
            F.count("*").alias("files_seen"),
        )
        .select("*", "best.*", "best.booking.*")
        .withColumn("record_no", F.col("record_no").cast("bigint"))
    )
    file_metadata = loaded_files.select("file_id", "file_name", "sha256")
    traced = lookup(
        filter_permitted_instruments(deduplicated),
        file_metadata,
        ["file_id"],
        same_keys_as=records,
    )
    with store.commit() as commit:
        return commit.replace(
            TRACED_TRADES,
            traced.select(
                *TRADE_COLUMNS, *LINEAGE_COLUMNS, "records_seen", "files_seen"
            ),
        )
