"""Detailed reconciliation of the trade feed against the risk system's positions."""

from pyspark.sql import DataFrame, SparkSession

from tradevet.operators import reconciliation
from tradevet.operators.break_causes import explain_breaks
from tradevet.operators.cleaning import clean
from tradevet.sources.tables import Tables


def reconciliation_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades with positions in EUR per counterparty and currency, classifying breaks."""
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile_by_currency(
        clean(tables.bookings), tables.positions, tables.rates
    )


def reconciliation_by_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each position snapshot with the trade book as of its report date."""
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile_by_report_date(tables.bookings, tables.positions)


def break_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected, superseded or mis-keyed records that could explain each break."""
    tables = Tables(spark, data_dir)
    return explain_breaks(tables.bookings, tables.positions, tables.rates)
