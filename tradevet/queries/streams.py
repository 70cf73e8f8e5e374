"""Reports on the output of each streaming job after a backfill from historical data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradevet.plans.trade_book import current_trades
from tradevet.schemas import BOOKINGS
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables
from tradevet.streaming import (
    bursts,
    deadlines,
    file_ingest,
    limit_alerts,
    live_book,
    screening,
)
from tradevet.streaming.runner import (
    backfill,
    backfill_in_place,
    max_stateful_wave_bytes,
)


def _backfill_unordered(
    start: Callable[..., StreamingQuery], tables: Tables
) -> TableStore:
    return backfill_in_place(
        start, tables.spark, tables.path("raw_transactions"), BOOKINGS
    )


def streamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count and loaded record count of each distinct trade file."""
    store = backfill(
        file_ingest.start_file_ingest, Tables(spark, data_dir).delivered_files
    )
    return file_ingest.summarise_loaded_contents(store)


def streamed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exceptions table: one row per booking and failed row-level rule."""
    tables = Tables(spark, data_dir)
    store = _backfill_unordered(
        partial(screening.start_screening, limits=tables.limits), tables
    )
    return store.read(screening.EXCEPTIONS)


def streamed_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of on-time, failing and late bookings per booking day and source."""
    tables = Tables(spark, data_dir)
    store = backfill(
        partial(screening.start_daily_quality, limits=tables.limits), tables.bookings
    )
    return store.read(screening.DAILY_QUALITY)


def streamed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of cleaned trades maintained by the streaming job."""
    store = _backfill_unordered(live_book.start_trade_book, Tables(spark, data_dir))
    return current_trades(store).drop("bookings_seen")


def streamed_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live exposure and limit breach of each counterparty with active trades."""
    tables = Tables(spark, data_dir)
    start_query = partial(live_book.start_limit_monitor, limits=tables.limits)
    return _backfill_unordered(start_query, tables).read(live_book.EXPOSURES)


def streamed_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts marking the start or end of each counterparty limit breach."""
    tables = Tables(spark, data_dir)
    start_query = partial(limit_alerts.start_limit_alerts, limits=tables.limits)
    store = backfill(start_query, tables.bookings, tables.limit_updates)
    limit_alerts.flush_buffered_events(store, tables.limits)
    return store.read(limit_alerts.ALERTS)


def streamed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bursts of resent bookings, including bursts that are still open."""
    bookings = Tables(spark, data_dir).bookings
    store = backfill(
        bursts.start_burst_detection, bookings, wave_bytes=bursts.BATCH_BYTES
    )
    return bursts.read_all_bursts(store)


def streamed_deadline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for active trades with a late or missing repository reference."""
    bookings = Tables(spark, data_dir).bookings
    wave_bytes = max_stateful_wave_bytes(spark)
    store = backfill(deadlines.start_deadline_alerts, bookings, wave_bytes=wave_bytes)
    return store.read(deadlines.ALERTS)
