"""Data quality and timeliness metrics for the feed, by source and over time."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradevet.functions.logic import null_to_false
from tradevet.functions.parsing import as_text
from tradevet.functions.times import truncate_to_day, truncate_to_month, seconds_between
from tradevet.operators.checks import ROW_RULE_IDS, fails_any_rule, with_failed_rules
from tradevet.operators.cleaning import standardise
from tradevet.operators.joins import join_on
from tradevet.operators.ordering import (
    Running,
    exact_quantiles,
    with_preceding_aggregates,
)

# 2**14 buckets give a standard error of about 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
_SKETCHED_IDS = {"trades": "trade_id", "counterparties": "counterparty_id"}


def failures_by_source(bookings: DataFrame, limits: DataFrame) -> DataFrame:
    """Count the bookings that fail each row rule, by source system and month received."""
    failure_counts = [
        F.count_if(F.find_in_set(F.lit(rule), "failed_rules") > 0).alias(
            f"{rule.lower()}_failed"
        )
        for rule in ROW_RULE_IDS
    ]
    return (
        with_failed_rules(bookings, limits)
        .groupBy(
            as_text("source_system").alias("source_system"),
            truncate_to_month("received_at").alias("received_month"),
        )
        .agg(
            F.count("*").alias("bookings"),
            *failure_counts,
            F.count_if(fails_any_rule()).alias("failing_bookings"),
            (F.count_if(~fails_any_rule()) / F.count("*")).alias("pass_rate"),
        )
    )


def failure_spikes(
    bookings: DataFrame,
    limits: DataFrame,
    baseline_days: int = 28,
    factor: int = 2,
    min_failing: int = 5,
) -> DataFrame:
    """Count daily failures and flag days whose failure rate exceeds ``factor`` times the baseline.

    The window runs over daily totals, so it holds one row per calendar day.
    """
    daily_counts = (
        with_failed_rules(bookings, limits)
        .groupBy(truncate_to_day("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(fails_any_rule()).alias("failing"),
        )
    )
    baseline_window = Window.orderBy(F.unix_date("received_date")).rangeBetween(
        -baseline_days, -1
    )
    baselines = {
        f"baseline_{name}": F.zeroifnull(F.sum(name).over(baseline_window))
        for name in ("bookings", "failing")
    }

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(19,0)") * F.col(right)

    # Cross-multiply the rates so the comparison is exact, and false when there is no baseline.
    current = multiply("failing", "baseline_bookings")
    baseline = multiply("baseline_failing", "bookings")
    is_alert = (current > baseline * factor) & (F.col("failing") >= min_failing)
    return daily_counts.withColumns(baselines).withColumn("is_alert", is_alert)


def delivery_delays(bookings: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Compute delivery delay quantiles and counts of late and out-of-order bookings per source."""
    arrivals = (
        standardise(bookings)
        .groupBy("trade_id", "received_at", "booking_timestamp", "source_system")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "delay", seconds_between(F.col("booking_timestamp"), F.col("received_at"))
        )
    )
    # Break ties by booking time so rows received together are never out of order with each other.
    sequenced = with_preceding_aggregates(
        arrivals,
        ["trade_id"],
        ["received_at", "booking_timestamp", "source_system"],
        newest_so_far=Running.max("booking_timestamp"),
    )
    is_out_of_order = (F.col("trade_id") != "") & (
        F.col("newest_so_far") > F.col("booking_timestamp")
    )

    def count_bookings_if(condition: Column) -> Column:
        return F.sum(F.col("copies") * null_to_false(condition).cast("int"))

    counts = sequenced.groupBy("source_system").agg(
        F.sum("copies").alias("bookings"),
        count_bookings_if(F.col("delay").isNull()).alias("untimed"),
        count_bookings_if(F.col("delay") > late_after_seconds).alias("late"),
        count_bookings_if(is_out_of_order).alias("out_of_order"),
    )
    quantiles = exact_quantiles(
        sequenced,
        ["source_system"],
        "delay",
        {"median_delay": Fraction(1, 2), "p99_delay": Fraction(99, 100)},
        weight="copies",
    )
    return join_on(
        counts, quantiles.drop("value_count"), ["source_system"], null_safe=True
    )


def monthly_sketches(bookings: DataFrame) -> DataFrame:
    """Count bookings and build a HyperLogLog sketch of each id column, by month received."""
    # The sketch ignores empty strings, which count as ids here. A prefix keeps them; nulls stay null.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit(":"), as_text(column)), SKETCH_PRECISION).alias(
            name
        )
        for name, column in _SKETCHED_IDS.items()
    ]
    by_month = bookings.groupBy(
        truncate_to_month("received_at").alias("received_month")
    )
    return by_month.agg(F.count("*").alias("bookings"), *sketches)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the :func:`monthly_sketches` of several deliveries into one row per month."""
    return sketches.groupBy("received_month").agg(
        F.sum("bookings").alias("bookings"),
        *[F.hll_union_agg(name).alias(name) for name in _SKETCHED_IDS],
    )


def distinct_ids_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct id counts from one row of sketches per month."""
    cumulative_window = Window.orderBy("received_month")
    return sketches.select(
        "received_month",
        "bookings",
        *[F.hll_sketch_estimate(name).alias(name) for name in _SKETCHED_IDS],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in _SKETCHED_IDS
        ],
    )
