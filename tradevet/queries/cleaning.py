"""Reports on the trade feed after each cleaning step, and the cleaning audit log."""

from pyspark.sql import DataFrame, SparkSession

from tradevet.functions.parsing import as_flag
from tradevet.operators import cleaning
from tradevet.operators.amendments import field_changes
from tradevet.plans import trade_book
from tradevet.plans.validation import CLEANING_LOG, clean_with_audit_trail
from tradevet.schemas import DATE_COLUMNS, TRADE_COLUMNS
from tradevet.sources.replay import split_by_arrival_period
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables


def stripped_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings with whitespace trimmed from their string columns."""
    return cleaning.strip_text(Tables(spark, data_dir).bookings.select(*TRADE_COLUMNS))


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three date columns of each booking; unparseable values become null."""
    return cleaning.parse_dates(
        Tables(spark, data_dir).bookings.select("trade_id", *DATE_COLUMNS)
    )


def parsed_booking_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each booking timestamp; unparseable values become null."""
    bookings = Tables(spark, data_dir).bookings
    return cleaning.parse_booking_time(bookings.select("trade_id", "booking_timestamp"))


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's raw and decimal notional, and its clearing flag as a boolean."""
    bookings = cleaning.with_amount(Tables(spark, data_dir).bookings)
    clearing_flag = as_flag("clearing_eligible").alias("flag")
    return bookings.select("trade_id", "notional_amount", "amount", clearing_flag)


def standardised_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings with trimmed strings, parsed dates and a parsed booking timestamp."""
    return cleaning.standardise(Tables(spark, data_dir).bookings.select(*TRADE_COLUMNS))


def permitted_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised bookings with a permitted instrument, including superseded ones."""
    return cleaning.filter_permitted_instruments(standardised_bookings(spark, data_dir))


def latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest booking per trade, without filtering by instrument."""
    return cleaning.latest_bookings(standardised_bookings(spark, data_dir))


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trades used as input by most other reports."""
    return cleaning.clean(Tables(spark, data_dir).bookings)


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of whether each booking was kept and which values were changed."""
    store = TableStore.temporary(spark)
    clean_with_audit_trail(Tables(spark, data_dir).bookings, store)
    return store.read(CLEANING_LOG)


def upserted_trades(
    spark: SparkSession, data_dir: str, period: str = "quarter"
) -> DataFrame:
    """Return the trade book after upserting one delivery per period and replaying the last."""
    store = TableStore.temporary(spark)
    deliveries = list(
        split_by_arrival_period(Tables(spark, data_dir).bookings, period).items()
    )
    for batch_id, bookings in [*deliveries, deliveries[-1]]:
        trade_book.apply_delivery(store, bookings, batch_id)
    return trade_book.current_trades(store)


def amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between consecutive bookings of each trade."""
    return field_changes(Tables(spark, data_dir).bookings)
