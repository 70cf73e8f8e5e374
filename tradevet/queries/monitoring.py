"""Feed monitoring metrics over time and by source system."""

from pyspark.sql import DataFrame, SparkSession

from tradevet.operators import monitoring, notionals
from tradevet.operators.cleaning import clean
from tradevet.plans import volume_monitor
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly failure counts per source system and rule, to trace errors upstream."""
    tables = Tables(spark, data_dir)
    return monitoring.failures_by_source(tables.bookings, tables.limits)


def quality_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's failure rate with its recent baseline and flag spikes."""
    tables = Tables(spark, data_dir)
    return monitoring.failure_spikes(tables.bookings, tables.limits)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery latency and out-of-order booking counts per source."""
    return monitoring.delivery_delays(Tables(spark, data_dir).bookings)


def monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct trades and counterparties from stored sketches."""
    store = TableStore.temporary(spark)
    volume_monitor.update_sketches(store, Tables(spark, data_dir).bookings, "history")
    return volume_monitor.monthly_volumes(store)


def notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notional quantiles per instrument and currency, for setting size thresholds."""
    return notionals.size_quantiles(clean(Tables(spark, data_dir).bookings))
