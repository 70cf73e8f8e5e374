"""Reconciliation of the trade feed against the risk system's positions.

The two sides are unioned and aggregated rather than joined. This needs one shuffle with partial
aggregation, treats null as a regular key, and counts a missing side as zero.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradevet.domain import Thresholds
from tradevet.functions.logic import first_matching_label, null_to_false
from tradevet.functions.money import exceeds_tolerance, total
from tradevet.functions.times import truncate_to_day
from tradevet.operators.checks import is_active
from tradevet.operators.cleaning import (
    filter_permitted_instruments,
    preference_order,
    standardise,
)
from tradevet.operators.exposure import active_trades
from tradevet.operators.fx import convert_at_current_rates
from tradevet.operators.joins import union_all
from tradevet.operators.ordering import first_per_key

_METRIC_COLUMNS = (
    "trade_exposure",
    "position_exposure",
    "trade_count",
    "position_count",
)


def get_position_snapshot(
    positions: DataFrame, report_date: date | None = None
) -> DataFrame:
    """Return the positions for ``report_date``, defaulting to the latest date."""
    snapshot_date = (
        F.lit(report_date)
        if report_date
        else positions.agg(F.max("report_date")).scalar()
    )
    return positions.filter(F.col("report_date") == snapshot_date)


def _aggregate_both_sides(
    booked: DataFrame, positions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum exposures and trade counts per key for both booked trades and reported positions."""
    reported = positions.select(
        *keys,
        "net_notional_eur",
        "active_trade_count",
        F.lit(True).alias("is_position"),
    )
    return (
        union_all([booked.select(*keys, "amount", "trades"), reported])
        .groupBy(*keys)
        .agg(
            total("amount").alias("trade_exposure"),
            total("net_notional_eur").alias("position_exposure"),
            F.zeroifnull(F.sum("trades")).alias("trade_count"),
            F.zeroifnull(F.sum("active_trade_count")).alias("position_count"),
            (F.count("trades") - F.count("amount")).alias("unpriced_trades"),
            F.count("is_position").alias("position_rows"),
        )
    )


def has_exposure_break(tolerance: Decimal = Thresholds.tolerance) -> Column:
    """Check whether the exposures differ by more than ``tolerance``, relative to the position."""
    return exceeds_tolerance(
        F.col("trade_exposure"), F.col("position_exposure"), tolerance
    )


def has_count_break() -> Column:
    """Check whether the booked and reported active trade counts differ."""
    return F.col("trade_count") != F.col("position_count")


def reconcile_by_counterparty(trades: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare active notionals and counts to the latest snapshot, per counterparty on either side."""
    booked = active_trades(trades).withColumn("trades", F.lit(1))
    comparison = _aggregate_both_sides(
        booked, get_position_snapshot(positions), ["counterparty_id"]
    )
    return comparison.select("counterparty_id", *_METRIC_COLUMNS)


def reconcile_totals(trades: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the :func:`reconcile_by_counterparty` metrics for the whole book as exactly one row."""
    booked = active_trades(trades).withColumn("trades", F.lit(1))
    return _aggregate_both_sides(booked, get_position_snapshot(positions), []).select(
        *_METRIC_COLUMNS
    )


def reconcile_by_currency(
    trades: DataFrame,
    positions: DataFrame,
    rates: DataFrame,
    tolerance: Decimal = Thresholds.tolerance,
) -> DataFrame:
    """Compare trades and positions in EUR per counterparty and currency, and classify any break."""
    booked = convert_at_current_rates(trades.filter(is_active()), rates).select(
        "counterparty_id",
        F.col("notional_currency").alias("currency"),
        F.col("amount_eur").alias("amount"),
        F.lit(1).alias("trades"),
    )
    outcome = first_matching_label(
        {
            "NO_POSITION": F.col("position_rows") == 0,
            "NO_TRADES": F.col("trade_count") == 0,
            "COUNT_BREAK": has_count_break(),
            "UNPRICED": F.col("unpriced_trades") > 0,
            "AMOUNT_BREAK": has_exposure_break(tolerance),
        },
        otherwise="MATCHED",
    )
    return _aggregate_both_sides(
        booked, get_position_snapshot(positions), ["counterparty_id", "currency"]
    ).select(
        "counterparty_id",
        "currency",
        F.col("trade_exposure").alias("trade_eur"),
        F.col("position_exposure").alias("position_eur"),
        "trade_count",
        "position_count",
        outcome.alias("outcome"),
    )


def active_book_over_time(bookings: DataFrame) -> DataFrame:
    """Return each counterparty's active ``trades`` and ``amount`` per interval ``[day, next_day)``.

    A booking is effective from its booking date until the trade is rebooked, so one pass over the
    feed gives the book as of every date. Both windows run over data already reduced to one row
    per key and calendar day.
    """
    dated_bookings = standardise(bookings).withColumn(
        "day", truncate_to_day("booking_timestamp")
    )
    daily_latest = first_per_key(
        dated_bookings.dropna(subset="day"), ["trade_id", "day"], preference_order()
    )
    rebooked_on = F.lead("day").over(Window.partitionBy("trade_id").orderBy("day"))
    active_versions = active_trades(
        filter_permitted_instruments(
            daily_latest.withColumn("rebooked_on", rebooked_on)
        )
    )
    change_events = F.array(
        F.struct("day", F.lit(1).alias("sign")),
        F.struct(F.col("rebooked_on").alias("day"), F.lit(-1).alias("sign")),
    )
    counterparty_window = Window.partitionBy("counterparty_id").orderBy("day")
    return (
        active_versions.select("counterparty_id", "amount", F.inline(change_events))
        .dropna(subset="day")
        .groupBy("counterparty_id", "day")
        .agg(
            F.sum("sign").alias("trades"),
            total(F.col("amount") * F.col("sign")).alias("amount"),
        )
        .select(
            "counterparty_id",
            "day",
            F.lead("day").over(counterparty_window).alias("next_day"),
            F.sum("trades").over(counterparty_window).alias("trades"),
            F.sum("amount").over(counterparty_window).alias("amount"),
        )
    )


def reconcile_by_report_date(
    bookings: DataFrame, positions: DataFrame, tolerance: Decimal = Thresholds.tolerance
) -> DataFrame:
    """Reconcile each position snapshot against the end-of-day book for its report date."""
    snapshots = positions.dropna(subset="report_date")
    # The set holds at most one entry per calendar day, regardless of the number of positions.
    report_dates = snapshots.agg(F.collect_set("report_date")).scalar()

    def is_in_interval(report_date: Column) -> Column:
        return (F.col("day") <= report_date) & ~null_to_false(
            F.col("next_day") <= report_date
        )

    booked = (
        active_book_over_time(bookings)
        .filter(F.col("trades") > 0)
        .withColumn("report_dates", report_dates)
        .withColumn("report_date", F.explode(F.filter("report_dates", is_in_interval)))
    )
    return _aggregate_both_sides(
        booked, snapshots, ["report_date", "counterparty_id"]
    ).select(
        "report_date",
        "counterparty_id",
        *_METRIC_COLUMNS,
        has_exposure_break(tolerance).alias("exposure_break"),
        has_count_break().alias("count_break"),
    )
