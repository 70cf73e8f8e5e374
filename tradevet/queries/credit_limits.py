"""Reports on credit limit history, breaching trades and breach periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradevet.operators import breaches, limits
from tradevet.operators.cleaning import clean
from tradevet.plans import limit_book
from tradevet.queries import AS_OF
from tradevet.sources.replay import split_by_arrival_period
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables


def merged_limits(
    spark: SparkSession, data_dir: str, period: str = "quarter"
) -> DataFrame:
    """Return the limits table after merging one batch of updates per period."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    limit_book.initialise_limit_book(store, tables.limits)
    for batch_id, updates in split_by_arrival_period(
        tables.limit_updates, period
    ).items():
        limit_book.apply_updates(store, updates, batch_id)
    return limit_book.current_limits(store)


def limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published limit and rating history of each counterparty."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    limit_book.publish_history(store, tables.limits, tables.limit_updates)
    return store.read(limit_book.HISTORY)


def cover_at_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each trade had a sufficient approved limit on its trade date."""
    tables = Tables(spark, data_dir)
    history = limits.build_limit_history(tables.limits, tables.limit_updates)
    return limits.cover_at_trade_date(clean(tables.bookings), history)


def limit_reviews_due(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return limits that need reapproval because of their age or a rating downgrade."""
    tables = Tables(spark, data_dir)
    history = limits.build_limit_history(tables.limits, tables.limit_updates)
    return limits.reviews_due(clean(tables.bookings), history, as_of)


def limit_crossing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that caused a counterparty to exceed its limit."""
    tables = Tables(spark, data_dir)
    return breaches.find_limit_crossing_trades(clean(tables.bookings), tables.limits)


def breach_episodes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each period during which a counterparty exceeded its limit."""
    tables = Tables(spark, data_dir)
    return breaches.breach_episodes(clean(tables.bookings), tables.limits, as_of)


def largest_trades_in_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest active trades of each counterparty that exceeds its limit."""
    tables = Tables(spark, data_dir)
    return breaches.largest_trades_in_breach(clean(tables.bookings), tables.limits)
