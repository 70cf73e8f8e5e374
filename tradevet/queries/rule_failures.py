"""Reports on the records that fail each built-in rule.

Feed suite rules run on the raw bookings. Reconciliation and threshold rules require one row per
trade, so they run on the cleaned trades.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradevet.operators.cleaning import clean
from tradevet.queries import AS_OF
from tradevet.rules import catalogue
from tradevet.rules.rule import status_column
from tradevet.sources.feeds import Feeds
from tradevet.sources.tables import Tables


def _load_bookings_with_limits(spark: SparkSession, data_dir: str) -> Feeds:
    tables = Tables(spark, data_dir)
    return Feeds(tables.bookings, tables.limits)


def _load_trades_with_positions(spark: SparkSession, data_dir: str) -> Feeds:
    tables = Tables(spark, data_dir)
    return Feeds(clean(tables.bookings), positions=tables.positions)


def _load_bookings(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(Tables(spark, data_dir).bookings)


def _load_clean_trades(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(clean(Tables(spark, data_dir).bookings))


def incomplete_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """V1: Return bookings with a missing mandatory field."""
    return catalogue.mandatory_fields().failing_records(_load_bookings(spark, data_dir))


def unknown_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """V2: Return bookings whose instrument is not permitted."""
    return catalogue.permitted_instrument().failing_records(
        _load_bookings(spark, data_dir)
    )


def unknown_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """V3: Return bookings whose counterparty has no row in the limits table."""
    return catalogue.known_counterparty().failing_records(
        _load_bookings_with_limits(spark, data_dir)
    )


def dates_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """V4 and V5: Return bookings that settle before their trade date or mature too early."""
    return catalogue.date_order().failing_records(_load_bookings(spark, data_dir))


def non_positive_notionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """V6: Return bookings with a zero or negative notional."""
    return catalogue.positive_notional().failing_records(
        _load_bookings(spark, data_dir)
    )


def exposure_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """V7: Return counterparties whose exposure differs from the risk system's position."""
    return catalogue.exposure_reconciles().failing_records(
        _load_trades_with_positions(spark, data_dir)
    )


def count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """V8: Return counterparties whose active trade count differs from the risk system's."""
    return catalogue.counts_reconcile().failing_records(
        _load_trades_with_positions(spark, data_dir)
    )


def total_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """V9: Return both systems' totals with the rule's status, whether it passes or fails."""
    rule = catalogue.total_reconciles()
    totals = rule.subject(_load_trades_with_positions(spark, data_dir))
    return totals.select(*rule.evidence, status_column(rule.fails).alias("status"))


def exceeded_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """V10: Return counterparties that exceed their credit limit, with the breach amount."""
    return catalogue.within_credit_limit().failing_records(
        _load_bookings_with_limits(spark, data_dir)
    )


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """V11: Return individual trades large enough to require review."""
    return catalogue.no_large_trades().failing_records(
        _load_clean_trades(spark, data_dir)
    )


def stale_pending_trades(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """V12: Return trades that have been pending for too long."""
    return catalogue.no_stale_pending(as_of).failing_records(
        _load_clean_trades(spark, data_dir)
    )


def unreported_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """V13: Return active bookings without a trade repository reference."""
    return catalogue.reported_to_repository().failing_records(
        _load_bookings(spark, data_dir)
    )


def uncleared_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """V14: Return trades above the clearing threshold that are not marked as eligible."""
    return catalogue.cleared_above_threshold().failing_records(
        _load_clean_trades(spark, data_dir)
    )


def duplicated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """V15: Return all bookings whose trade id occurs more than once."""
    return catalogue.unique_trade_ids().failing_records(_load_bookings(spark, data_dir))
