"""Convert trade amounts to EUR."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradevet.functions.money import convert_currency
from tradevet.operators.cleaning import with_amount
from tradevet.operators.joins import lookup, lookup_as_of
from tradevet.schemas import RATE

HOME_CURRENCY = "EUR"


def daily_rates(rates: DataFrame) -> DataFrame:
    """Return the highest positive rate per foreign currency and day."""
    return (
        rates.filter((F.col("eur_rate") > 0) & (F.col("currency") != HOME_CURRENCY))
        .groupBy(F.col("currency").alias("notional_currency"), "rate_date")
        .agg(F.max("eur_rate").alias("eur_rate"))
    )


def _with_eur_amount(trades: DataFrame) -> DataFrame:
    is_eur = F.col("notional_currency") == HOME_CURRENCY
    return (
        with_amount(trades)
        .withColumn(
            "eur_rate", F.when(is_eur, F.lit(1).cast(RATE)).otherwise(F.col("eur_rate"))
        )
        .withColumn("amount_eur", convert_currency(F.col("amount"), F.col("eur_rate")))
    )


def convert_at_current_rates(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount``, plus the latest ``eur_rate`` and ``amount_eur`` (null if no rate exists)."""
    latest_rate = F.max_by("eur_rate", "rate_date").alias("eur_rate")
    current_rates = daily_rates(rates).groupBy("notional_currency").agg(latest_rate)
    return _with_eur_amount(lookup(trades, current_rates, ["notional_currency"]))


def convert_at_trade_date_rates(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Like :func:`convert_at_current_rates`, using the latest rate on or before the trade date."""
    window = Window.partitionBy("notional_currency").orderBy("rate_date")
    rate_periods = daily_rates(rates).withColumns(
        {"valid_from": F.col("rate_date"), "valid_to": F.lead("rate_date").over(window)}
    )
    with_rates = lookup_as_of(trades, rate_periods, "notional_currency", "trade_date")
    return _with_eur_amount(with_rates.drop("valid_from", "valid_to"))
