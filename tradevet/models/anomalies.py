"""Anomaly scoring based on how rare a trade's feature values are among comparable trades.

This is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012), with every
histogram grouped by context columns: a ten-year tenor is normal for a swap but anomalous for a
deposit. It is unsupervised, takes one pass to count and one to score, and reports the feature that
contributes most.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import first_matching_label
from tradevet.functions.times import truncate_to_day
from tradevet.models import features
from tradevet.operators.cleaning import with_amount
from tradevet.operators.joins import lookup, lookup_each
from tradevet.sources.scratch import materialise


def _histogram_features() -> dict[str, tuple[list[str], list[Column | str]]]:
    """Map each feature to its context columns and the values that define its histogram bins."""
    instrument = ["instrument_type"]
    booking_days = F.datediff(truncate_to_day("booking_timestamp"), "trade_date")
    return {
        "size": (
            [*instrument, "notional_currency"],
            [features.log_bucket(F.col("amount"), 3.0)],
        ),
        "tenor": (instrument, [features.log_bucket(features.tenor_days(), 2.0)]),
        "settlement": (
            instrument,
            [features.log_bucket(features.settlement_days(), 2.0)],
        ),
        "currency_pair": (instrument, ["base_currency", "quote_currency"]),
        "currency": (instrument, ["notional_currency"]),
        "booking_hour": (["source_system"], [features.booking_hour()]),
        "booking_delay": (["status"], [features.log_bucket(booking_days, 4.0)]),
        "source": (instrument, ["source_system"]),
    }


def score_anomalies(trades: DataFrame) -> DataFrame:
    """Return each trade's ``anomaly_score``, ``main_reason`` and per-feature scores.

    A feature's score is log2 of the largest bin count in its context divided by the count of the
    trade's own bin, so the most common value scores 0. The anomaly score is the sum of these scores.
    """
    feature_specs = _histogram_features()
    binned = materialise(
        with_amount(trades).select(
            "trade_id",
            *[
                _histogram_bin_keys(name, *spec).alias(name)
                for name, spec in feature_specs.items()
            ],
        )
    )
    bin_counts = (
        binned.select(F.inline(F.array(*feature_specs)))
        .groupBy("context", "bar")
        .count()
    )
    max_counts = bin_counts.groupBy("context").agg(F.max("count").alias("tallest"))
    log_ratio = F.round(F.log2(F.col("tallest") / F.col("count")), 3)
    bin_scores = materialise(
        lookup(bin_counts, max_counts, ["context"]).select(
            "bar", log_ratio.alias("score")
        )
    )

    trade_bins = binned.select(
        "trade_id", *[F.col(name)["bar"].alias(name) for name in feature_specs]
    )
    scored = lookup_each(
        trade_bins,
        {name: bin_scores.toDF(name, f"{name}_score") for name in feature_specs},
    )
    scores = {name.upper(): F.col(f"{name}_score") for name in feature_specs}
    max_score = F.nullifzero(F.greatest(*scores.values()))
    return scored.select(
        "trade_id",
        F.round(sum(scores.values()), 3).alias("anomaly_score"),
        first_matching_label(
            {name: score == max_score for name, score in scores.items()}
        ).alias("main_reason"),
        *scores.values(),
    )


def _histogram_bin_keys(
    feature_name: str, context_cols: list[str], values: list[Column | str]
) -> Column:
    """Build hash keys for a histogram and a bin, fixed in size regardless of input length."""
    histogram_key = F.xxhash64(
        F.lit(feature_name), *map(features.category, context_cols)
    )
    bin_key = F.xxhash64(histogram_key, *map(features.category, values))
    return F.struct(histogram_key.alias("context"), bin_key.alias("bar"))
