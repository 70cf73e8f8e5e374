"""Detect duplicate deals booked under different trade ids."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradevet.functions.logic import null_to_false
from tradevet.functions.parsing import matches
from tradevet.functions.times import epoch_seconds, seconds_between
from tradevet.operators.checks import is_active
from tradevet.operators.cleaning import with_amount
from tradevet.operators.graphs import connected_components
from tradevet.operators.joins import lookup
from tradevet.operators.ordering import Running, with_preceding_aggregates
from tradevet.sources.scratch import materialise

DEAL_TERMS = (
    "counterparty_id",
    "instrument_type",
    "buy_sell",
    "notional_currency",
    "amount",
    "value_date",
    "maturity_date",
)
MAX_GAP = timedelta(hours=2)


def _filter_live_trades(trades: DataFrame) -> DataFrame:
    is_cancelled = null_to_false(F.col("status") == "CANCELLED")
    return with_amount(trades.filter(F.col("trade_id").isNotNull() & ~is_cancelled))


def _select_match_columns(live_trades: DataFrame) -> DataFrame:
    return live_trades.select("trade_id", "booking_timestamp", *DEAL_TERMS).dropna()


def find_duplicate_deals(trades: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Pair each trade with the previous one with the same terms, if booked within ``max_gap``."""
    booked_at = F.col("booking_timestamp")
    previous_booked_at = F.col("previous.booking_timestamp")
    order = ["booking_timestamp", "trade_id"]
    with_previous = with_preceding_aggregates(
        _select_match_columns(_filter_live_trades(trades)),
        DEAL_TERMS,
        order,
        previous=Running.max(F.struct(*order)),
    )
    return with_previous.filter(
        booked_at - previous_booked_at <= F.lit(max_gap)
    ).select(
        "trade_id",
        F.col("previous.trade_id").alias("previous_trade_id"),
        "counterparty_id",
        "amount",
        seconds_between(previous_booked_at, booked_at).alias("gap_seconds"),
    )


def find_shared_references(trades: DataFrame) -> DataFrame:
    """Find repository references shared by trades, which pass the presence rule but hide gaps."""
    return (
        trades.filter(F.col("trade_repository_ref") != "")
        .groupBy("trade_repository_ref")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(is_active()).alias("active_trades"),
            F.count_distinct("counterparty_id").alias("counterparties"),
            F.min("trade_id").alias("first_trade_id"),
        )
        .filter(F.col("trades") > 1)
    )


def cluster_duplicate_deals(
    trades: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Cluster trades for review by duplicate terms or a shared, well-formed repository reference.

    Each trade is linked to one representative of its run of duplicates and one of its reference,
    so there are at most two edges per trade, and a long run needs no extra iterations.
    """
    columns = ("trade_id", "booking_timestamp", "trade_repository_ref", *DEAL_TERMS)
    live_trades = materialise(_filter_live_trades(trades).select(*columns))
    edges = _links_by_terms(live_trades, max_gap).unionByName(
        _links_by_reference(live_trades)
    )
    members = connected_components(edges.withColumnRenamed("trade_id", "node"))
    members = members.toDF("trade_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup(members, cluster_sizes, ["cluster_id"])


def _links_by_reference(live_trades: DataFrame) -> DataFrame:
    reported = live_trades.filter(matches("trade_repository_ref", r"TR-\d+"))
    shared_refs = (
        reported.groupBy("trade_repository_ref")
        .agg(F.min("trade_id").alias("other"), F.count("*").alias("trades"))
        .filter(F.col("trades") > 1)
    )
    return lookup(reported, shared_refs, ["trade_repository_ref"], "inner").select(
        "trade_id", "other"
    )


def _links_by_terms(live_trades: DataFrame, max_gap: timedelta) -> DataFrame:
    """Link each run of duplicates (see :func:`find_duplicate_deals`) to its smallest trade id.

    Trades with equal terms in one time bucket of width ``max_gap`` always belong to the same run,
    so runs are found by sessionising the buckets, whose number is bounded by the date range.
    """
    bucket = F.floor(
        epoch_seconds(F.col("booking_timestamp")) / int(max_gap.total_seconds())
    )
    bucketed = _select_match_columns(live_trades).withColumn("slot", bucket)
    bucket_window = Window.partitionBy(*DEAL_TERMS).orderBy("slot")
    continues_run = F.col("opens") - F.lag("closes").over(bucket_window) <= F.lit(
        max_gap
    )
    run_window = Window.partitionBy(*DEAL_TERMS, "run")
    runs = (
        bucketed.groupBy(*DEAL_TERMS, "slot")
        .agg(
            F.min("booking_timestamp").alias("opens"),
            F.max("booking_timestamp").alias("closes"),
            F.min("trade_id").alias("smallest"),
            F.count("*").alias("trades"),
        )
        .withColumn(
            "run", F.count_if(~null_to_false(continues_run)).over(bucket_window)
        )
        .withColumns(
            {
                "other": F.min("smallest").over(run_window),
                "trades": F.sum("trades").over(run_window),
            }
        )
        .filter(F.col("trades") > 1)
        .select(*DEAL_TERMS, "slot", "other")
    )
    return lookup(bucketed, runs, [*DEAL_TERMS, "slot"], "inner").select(
        "trade_id", "other"
    )
