"""Quantiles and outlier detection for trade notionals."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradevet.functions.logic import first_matching_label
from tradevet.operators.cleaning import with_amount
from tradevet.operators.joins import lookup
from tradevet.operators.ordering import exact_quantiles
from tradevet.sources.scratch import materialise

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_PEER_GROUP_KEY = ("counterparty_id", "instrument_type", "notional_currency")


def _materialise_positive_amounts(trades: DataFrame, *columns: str) -> DataFrame:
    """Return positive amounts with the given columns, materialised because they are read twice."""
    return materialise(with_amount(trades).select(*columns, "amount")).filter(
        F.col("amount") > 0
    )


def find_outliers(
    trades: DataFrame, factor: int = 20, min_peers: int = 10
) -> DataFrame:
    """Find notionals more than ``factor`` times above or below their peer group's median.

    These are likely data entry errors. Peers share a counterparty, instrument and currency.
    """
    amounts = _materialise_positive_amounts(
        trades.dropna(subset=list(_PEER_GROUP_KEY)), "trade_id", *_PEER_GROUP_KEY
    )
    medians = (
        exact_quantiles(
            amounts, _PEER_GROUP_KEY, "amount", {"peer_median": Fraction(1, 2)}
        )
        .withColumnRenamed("value_count", "peer_count")
        .filter(F.col("peer_count") >= min_peers)
    )
    amount = F.col("amount")
    median = F.col("peer_median")
    direction = first_matching_label(
        {"HIGH": amount > median * factor, "LOW": amount * factor < median}
    )
    return (
        lookup(amounts, medians, _PEER_GROUP_KEY, "inner")
        .select("trade_id", "counterparty_id", amount, "peer_count", median)
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate notional quantiles per instrument and currency, with rank error at most 1/accuracy.

    The sketch uses doubles, and up to 12,800 large amounts can round to the same double. A second
    pass resolves the rank by counting the amounts between estimates and, separately, each amount
    that rounds to an estimate.
    """
    keys = ("instrument_type", "notional_currency")
    amounts = _materialise_positive_amounts(trades, *keys)
    amount_double = F.col("amount").cast("double")
    estimates = amounts.groupBy(*keys).agg(
        F.percentile_approx(amount_double, list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
        F.count("*").alias("trades"),
    )
    bucket = F.size(F.filter("estimates", lambda estimate: estimate < amount_double))
    tied_amount = F.when(F.array_contains("estimates", amount_double), F.col("amount"))
    cumulative_window = Window.partitionBy(*keys).orderBy(
        "stretch", F.asc_nulls_first("amount")
    )
    histogram = (
        lookup(amounts, estimates, keys, null_safe=True)
        .groupBy(
            *estimates.columns, bucket.alias("stretch"), tied_amount.alias("amount")
        )
        .count()
        .withColumn("reached", F.sum("count").over(cumulative_window))
    )

    def resolve_quantile(index: int, name: str) -> Column:
        candidate = F.when(amount_double == F.col("estimates")[index], F.col("amount"))
        reaches_rank = F.col("reached") >= QUANTILES[name] * F.col("trades")
        return F.coalesce(
            F.min(F.when(reaches_rank, candidate)), F.max(candidate)
        ).alias(name)

    quantiles = [resolve_quantile(index, name) for index, name in enumerate(QUANTILES)]
    return histogram.groupBy(*keys, "trades").agg(*quantiles)
