"""Counterparty exposure reports computed from the cleaned trades."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradevet.operators import exposure, fx
from tradevet.operators.cleaning import clean
from tradevet.queries import AS_OF
from tradevet.sources.tables import Tables


def counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty's end-of-day exposure, credit limit and breach amount."""
    tables = Tables(spark, data_dir)
    exposures = exposure.exposure_against_limits(clean(tables.bookings), tables.limits)
    metric_cols = (
        "active_trades",
        "total_exposure_eur",
        "credit_limit_eur",
        "breach_amount_eur",
    )
    return exposures.select("counterparty_id", *metric_cols)


def net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty's directional position per currency."""
    return exposure.directional_exposure(clean(Tables(spark, data_dir).bookings))


def values_at_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's notional to EUR at the latest FX rate."""
    tables = Tables(spark, data_dir)
    converted = fx.convert_at_current_rates(clean(tables.bookings), tables.rates)
    return converted.select(
        "trade_id", "notional_currency", "amount", "eur_rate", "amount_eur"
    )


def values_at_trade_date_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's notional to EUR at the FX rate as of its trade date."""
    tables = Tables(spark, data_dir)
    return fx.convert_at_trade_date_rates(clean(tables.bookings), tables.rates).select(
        "trade_id",
        "trade_date",
        "notional_currency",
        "rate_date",
        "eur_rate",
        "amount_eur",
    )


def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net exposure in EUR with each approved limit."""
    tables = Tables(spark, data_dir)
    return exposure.utilisation(clean(tables.bookings), tables.limits, tables.rates)


def exposure_by_country_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure, breaches and concentration by jurisdiction and rating, with subtotals."""
    tables = Tables(spark, data_dir)
    return exposure.by_country_and_rating(clean(tables.bookings), tables.limits)


def maturity_ladder(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return active exposure by maturity band, including trades still active after maturity."""
    tables = Tables(spark, data_dir)
    return exposure.exposure_by_maturity_band(
        clean(tables.bookings), tables.rates, as_of
    )


def group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exposure and limits to each counterparty's ultimate owner."""
    tables = Tables(spark, data_dir)
    return exposure.exposure_by_ownership_group(
        clean(tables.bookings), tables.limits, tables.ownership
    )
