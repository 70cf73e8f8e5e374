"""Credit limit breach analysis: which trades caused each breach and how long it lasted."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradevet.functions.money import null_to_zero, total
from tradevet.operators.cleaning import with_amount
from tradevet.operators.exposure import (
    active_trades,
    exposure_against_limits,
    is_in_breach,
)
from tradevet.operators.joins import lookup
from tradevet.operators.ordering import Running, top_per_key, with_preceding_aggregates


def find_limit_crossing_trades(trades: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the active trades that, in booking order, took their counterparty above its limit."""
    active = (
        active_trades(trades)
        .filter(F.col("counterparty_id").isNotNull())
        .select("trade_id", "counterparty_id", "booking_timestamp", "amount")
    )
    running_exposure = with_preceding_aggregates(
        active,
        ["counterparty_id"],
        ["booking_timestamp", "trade_id"],
        exposure_before=Running.sum(null_to_zero("amount")),
    ).withColumn("exposure_after", F.col("exposure_before") + null_to_zero("amount"))
    limit = F.col("credit_limit_eur")
    return (
        lookup(
            running_exposure,
            limits.select("counterparty_id", limit),
            ["counterparty_id"],
            "inner",
        )
        .filter((F.col("exposure_before") <= limit) & (F.col("exposure_after") > limit))
        .drop("amount")
    )


def largest_trades_in_breach(
    trades: DataFrame, limits: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` largest active trades of each counterparty in breach.

    ``clears_breach`` indicates whether removing that trade alone would resolve the breach.
    """
    breaches = exposure_against_limits(trades, limits).filter(is_in_breach())
    trade_amounts = active_trades(trades).select(
        "counterparty_id", "trade_id", "amount"
    )
    order = [F.desc_nulls_last("amount"), F.asc_nulls_last("trade_id")]
    return (
        top_per_key(trade_amounts, ["counterparty_id"], order, top_n, "trade_rank")
        .filter(F.col("amount").isNotNull())
        .join(breaches, "counterparty_id")
        .select(
            "counterparty_id", "trade_rank", "trade_id", "amount", "breach_amount_eur"
        )
        .withColumn("clears_breach", F.col("amount") >= F.col("breach_amount_eur"))
    )


def outstanding_exposure(trades: DataFrame, as_of: date) -> DataFrame:
    """Return each counterparty's periods of constant exposure up to ``as_of``.

    An active or settled trade is outstanding from its value date until the day before it matures.
    Each trade is exploded into two movements rather than one row per day, and the movements are
    netted per day, so each window partition has at most one row per calendar day.
    """
    outstanding = with_amount(trades).filter(
        F.col("status").isin("ACTIVE", "SETTLED")
        & (F.col("value_date") < F.col("maturity_date"))
    )
    movements = F.array(
        F.struct(
            F.col("value_date").alias("first_day"), F.col("amount").alias("movement")
        ),
        F.struct(
            F.col("maturity_date").alias("first_day"),
            (-F.col("amount")).alias("movement"),
        ),
    )
    window = Window.partitionBy("counterparty_id").orderBy("first_day")
    period_end = F.date_sub(F.lead("first_day").over(window), 1)
    return (
        outstanding.select("counterparty_id", F.inline(movements))
        .filter(F.col("first_day") <= F.lit(as_of))
        .groupBy("counterparty_id", "first_day")
        .agg(total("movement").alias("movement"))
        .select(
            "counterparty_id",
            "first_day",
            F.coalesce(period_end, F.lit(as_of)).alias("last_day"),
            F.sum("movement").over(window).alias("exposure"),
        )
    )


def breach_episodes(trades: DataFrame, limits: DataFrame, as_of: date) -> DataFrame:
    """Return each run of consecutive days on which a counterparty exceeded a non-negative limit."""
    limit = F.col("credit_limit_eur")
    valid_limits = limits.filter(limit >= 0).select("counterparty_id", limit)
    exceeds_limit = F.col("exposure") > limit
    window = Window.partitionBy("counterparty_id").orderBy("first_day")
    return (
        outstanding_exposure(trades, as_of)
        .join(valid_limits, "counterparty_id")
        .withColumn("episode", F.count_if(~exceeds_limit).over(window))
        .filter(exceeds_limit)
        .groupBy("counterparty_id", "episode")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("exposure").alias("peak_exposure"),
        )
        .withColumn("is_open", F.col("last_day") == F.lit(as_of))
        .drop("episode")
    )
