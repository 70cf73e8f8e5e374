"""Reproducible sampling of trades for manual review and audit."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradevet.operators.joins import lookup
from tradevet.sources.scratch import materialise

_STRATUM = ("source_system", "instrument_type")
_BUCKET_DIGITS = 4


def stratified_sample(
    trades: DataFrame, rate: Fraction = Fraction(1, 100), seed: str = "audit-1"
) -> DataFrame:
    """Sample trades at ``rate`` per source and instrument, rounding each sample size up.

    Trades are selected in order of the SHA-256 hash of ``<seed>:<trade_id>``. The hash distributes
    even the largest stratum uniformly over 65,536 buckets. Bucket counts determine which buckets
    contribute to the sample, and only those are sorted, each independently.
    """
    candidates = materialise(
        trades.select("trade_id", *_STRATUM).dropna(subset="trade_id")
    )
    hashed = candidates.withColumn(
        "ticket", F.sha2(F.concat(F.lit(f"{seed}:"), "trade_id"), 256)
    ).withColumn("bucket", F.substring("ticket", 1, _BUCKET_DIGITS))

    stratum_window = Window.partitionBy(*_STRATUM)

    def is_below_quota(sampled_count: Column) -> Column:
        return sampled_count * rate.denominator < F.col("stratum_size") * rate.numerator

    buckets = (
        hashed.groupBy(*_STRATUM, "bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
        .filter(is_below_quota(F.col("ahead")))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*_STRATUM, "bucket").orderBy("ticket")
    )
    return (
        lookup(hashed, buckets, [*_STRATUM, "bucket"], "inner", null_safe=True)
        .withColumn("sample_rank", F.col("ahead") + rank_in_bucket)
        .filter(is_below_quota(F.col("sample_rank") - 1))
        .select("trade_id", *_STRATUM, "stratum_size", "sample_rank")
    )
