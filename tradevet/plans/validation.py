"""Validate a raw or cleaned trade feed and report the results."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.domain import Thresholds
from tradevet.operators.cleaning import audit_cleaning, clean
from tradevet.operators.profiling import profile_dirty_data
from tradevet.parallel import run_concurrently
from tradevet.rules.catalogue import clean_suite, feed_suite, full_suite
from tradevet.rules.report import SavedReport, new_run_folder, save_report
from tradevet.rules.rule import summarise
from tradevet.schemas import TRADE_COLUMNS
from tradevet.sources.feeds import FeedPaths, Feeds, is_parquet
from tradevet.sources.files import COMPACT_CODEC
from tradevet.sources.scratch import materialise
from tradevet.sources.store import TableStore

CLEANING_LOG = "cleaning_log"
REJECTED_BOOKINGS = "rejected_bookings"


def _ingest(spark: SparkSession, paths: FeedPaths) -> Feeds:
    """Read the feeds, materialising CSV trades once so each rule scans only the columns it needs."""
    feeds = paths.read(spark)
    if is_parquet(paths.trades):
        return feeds
    return replace(feeds, trades=materialise(feeds.trades, COMPACT_CODEC))


def check_feed(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Run the feed suite on the raw trades and return the results without saving a report."""
    return summarise(feed_suite(), _ingest(spark, paths))


def validate_feed(
    spark: SparkSession, paths: FeedPaths, output: str, run_time: datetime
) -> SavedReport:
    """Validate the raw trades and save the report."""
    return save_report(feed_suite(), _ingest(spark, paths), output, run_time)


def validate_after_cleaning(
    spark: SparkSession, paths: FeedPaths, output: str, run_time: datetime
) -> SavedReport:
    """Profile and clean the feed, validate the clean trades and save the report."""
    feeds = _ingest(spark, paths)
    run_folder = new_run_folder(run_time)
    profile_folder = f"{run_folder}/profile"
    trades, _ = run_concurrently(
        spark,
        [
            partial(materialise, clean(feeds.trades)),
            partial(
                profile_dirty_data(feeds.trades).write.parquet,
                f"{output}/{profile_folder}",
            ),
        ],
    )
    cleaning_summary = {
        "records_input": feeds.trades.count(),
        "records_clean": trades.count(),
        "profile": profile_folder,
    }
    clean_feeds = replace(feeds, trades=trades)
    return save_report(
        clean_suite(),
        clean_feeds,
        output,
        run_time,
        run_folder,
        {"cleaning": cleaning_summary},
    )


def clean_with_audit_trail(bookings: DataFrame, store: TableStore) -> DataFrame:
    """Clean the bookings, saving a per-booking audit log and the original rejected records."""
    is_kept = F.col("disposition") == "KEPT"
    audited = materialise(
        audit_cleaning(bookings).withColumn(
            "original", F.when(~is_kept, F.col("original"))
        ),
        COMPACT_CODEC,
    )
    arrival_columns = [name for name in ("received_at",) if name in audited.columns]
    audit_log = audited.select(
        "trade_id",
        "booking_timestamp",
        *arrival_columns,
        "disposition",
        "changed_columns",
    )
    rejected = audited.filter(~is_kept).select(
        "original.*", *arrival_columns, "disposition"
    )
    with store.commit() as commit:
        commit.replace_all({CLEANING_LOG: audit_log, REJECTED_BOOKINGS: rejected})
    return audited.filter(is_kept).select(*TRADE_COLUMNS)


def validate_in_full(
    spark: SparkSession,
    paths: FeedPaths,
    output: str,
    run_time: datetime,
    as_of: date,
    thresholds: Thresholds = Thresholds(),
) -> SavedReport:
    """Ingest all three feeds, clean with an audit trail, check every rule and save the report."""
    feeds = _ingest(spark, paths)
    run_folder = new_run_folder(run_time)
    audit_folder = f"{run_folder}/cleaning"
    store = TableStore(spark, f"{output}/{audit_folder}")
    clean_feeds = replace(feeds, trades=clean_with_audit_trail(feeds.trades, store))
    disposition_counts = dict(
        store.read(CLEANING_LOG).groupBy("disposition").count().collect()
    )
    cleaning_summary = {
        "records_input": sum(disposition_counts.values()),
        "records_clean": disposition_counts.get("KEPT", 0),
        "dispositions": disposition_counts,
        "audit_trail": audit_folder,
    }
    rules = full_suite(as_of, thresholds)
    return save_report(
        rules, clean_feeds, output, run_time, run_folder, {"cleaning": cleaning_summary}
    )
