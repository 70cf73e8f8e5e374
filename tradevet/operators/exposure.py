"""Compute counterparty exposure and compare it with credit limits.

Trades are always aggregated before the join to limits to avoid skew: a bank that holds most of the
trades contributes one row per input partition to the shuffle and one row to the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import first_matching_label, null_to_false
from tradevet.functions.money import null_to_zero, safe_ratio, total
from tradevet.functions.parsing import as_amount
from tradevet.operators.checks import is_active
from tradevet.operators.cleaning import with_amount
from tradevet.operators.fx import convert_at_current_rates
from tradevet.operators.graphs import find_roots
from tradevet.operators.joins import lookup
from tradevet.schemas import TOTAL
from tradevet.sources.scratch import materialise

BREACH_COLUMNS = (
    "counterparty_id",
    "counterparty_name",
    "total_exposure_eur",
    "credit_limit_eur",
    "breach_amount_eur",
)

# Inclusive upper bound of each maturity band, in days to maturity.
MATURITY_BANDS = {"OVERDUE": -1, "D0_30": 30, "D31_90": 90, "D91_365": 365}


def active_trades(trades: DataFrame) -> DataFrame:
    """Filter to active trades and add ``amount``."""
    return with_amount(trades.filter(is_active()))


def gross_exposure(trades: DataFrame) -> DataFrame:
    """Sum the notionals of active trades per counterparty, regardless of side or currency.

    ``valued_trades`` counts the ``active_trades`` that have a parseable amount.
    """
    return (
        active_trades(trades)
        .filter(F.col("counterparty_id").isNotNull())
        .groupBy("counterparty_id")
        .agg(
            F.count("*").alias("active_trades"),
            F.count("amount").alias("valued_trades"),
            total("amount").alias("total_exposure_eur"),
        )
    )


def exposure_deltas(signed_trades: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each trade's delta to :func:`gross_exposure`: ``sign`` 1 adds and -1 subtracts."""
    eligible = active_trades(signed_trades).filter(F.col("counterparty_id").isNotNull())
    return eligible.select(
        "counterparty_id",
        *passthrough_columns,
        F.col("sign").cast("bigint").alias("active_trades"),
        null_to_zero(F.col("amount") * F.col("sign")).alias("total_exposure_eur"),
    )


def with_breach(exposures: DataFrame, limits: DataFrame) -> DataFrame:
    """Join the limits and add ``breach_amount_eur``: 0 within the limit, null if there is none."""
    excess = F.col("total_exposure_eur") - F.col("credit_limit_eur")
    typed_limits = limits.withColumn("credit_limit_eur", as_amount("credit_limit_eur"))
    return exposures.join(typed_limits, "counterparty_id", "left").withColumn(
        "breach_amount_eur", F.when(excess <= 0, 0).otherwise(excess).cast(TOTAL)
    )


def exposure_against_limits(trades: DataFrame, limits: DataFrame) -> DataFrame:
    """Return exposure, limit and breach for each counterparty with active trades, listed or not."""
    return with_breach(gross_exposure(trades), limits)


def is_in_breach() -> Column:
    """Return whether exposure is strictly above the limit; requires :func:`with_breach`."""
    return F.col("breach_amount_eur") > 0


def _amount_for_side(side: str, amount_column: str) -> Column:
    return F.when(F.col("buy_sell") == side, F.col(amount_column))


def directional_exposure(trades: DataFrame) -> DataFrame:
    """Net active buys against sells per counterparty and currency."""
    bought = total(_amount_for_side("BUY", "amount"))
    sold = total(_amount_for_side("SELL", "amount"))
    return (
        active_trades(trades)
        .filter(F.col("counterparty_id").isNotNull())
        .groupBy("counterparty_id", "notional_currency")
        .agg(
            bought.alias("bought"),
            sold.alias("sold"),
            (bought - sold).alias("net"),
            F.count_if(~null_to_false(F.col("buy_sell").isin("BUY", "SELL"))).alias(
                "undirected_trades"
            ),
        )
    )


def utilisation(trades: DataFrame, limits: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each approved counterparty's net EUR exposure as a fraction of its limit."""
    signed_amount = F.coalesce(
        _amount_for_side("BUY", "amount_eur"), -_amount_for_side("SELL", "amount_eur")
    )
    net_exposures = (
        convert_at_current_rates(trades.filter(is_active()), rates)
        .groupBy("counterparty_id")
        .agg(
            total(signed_amount).alias("net"),
            F.count_if(signed_amount.isNull()).alias("unpriced"),
        )
    )
    net = null_to_zero("net")
    limit = F.col("credit_limit_eur")
    return limits.join(net_exposures, "counterparty_id", "left").select(
        "counterparty_id",
        limit,
        net.alias("net_exposure_eur"),
        F.zeroifnull("unpriced").alias("unpriced_trades"),
        safe_ratio(net, limit).alias("utilisation"),
        null_to_false(net > limit).alias("is_breach"),
    )


def by_country_and_rating(trades: DataFrame, limits: DataFrame) -> DataFrame:
    """Roll up exposure, breaches and concentration by country and rating, country, and overall."""
    exposure = total("total_exposure_eur")
    rolled_up = (
        exposure_against_limits(trades, limits)
        .rollup("country", "credit_rating")
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.count("*").alias("counterparties"),
            F.count_if(is_in_breach()).alias("breaches"),
            exposure.alias("total_exposure_eur"),
            safe_ratio(F.max("total_exposure_eur"), exposure).alias("largest_share"),
        )
    )
    return rolled_up.select("rollup_level", *rolled_up.drop("rollup_level").columns)


def exposure_by_maturity_band(
    trades: DataFrame, rates: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate active exposure in EUR by counterparty and maturity band."""
    days_to_maturity = F.datediff("maturity_date", F.lit(as_of))
    bands = {
        name: days_to_maturity <= max_days for name, max_days in MATURITY_BANDS.items()
    }
    band = first_matching_label(
        {"UNKNOWN": days_to_maturity.isNull(), **bands}, otherwise="OVER_365"
    )
    return (
        convert_at_current_rates(trades.filter(is_active()), rates)
        .groupBy("counterparty_id", band.alias("band"))
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("amount_eur").isNull()).alias("unpriced_trades"),
            total("amount_eur").alias("gross_eur"),
        )
    )


def exposure_by_ownership_group(
    trades: DataFrame, limits: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return each approved counterparty with its ultimate owner's group exposure and limit."""
    edges = ownership.select(
        F.col("entity_id").alias("node"), F.col("parent_id").alias("parent")
    )
    owners = find_roots(edges).withColumnRenamed("node", "counterparty_id")
    members = materialise(
        limits.join(owners, "counterparty_id", "left")
        .join(gross_exposure(trades), "counterparty_id", "left")
        .select(
            "counterparty_id",
            F.coalesce("root", "counterparty_id").alias("group_id"),
            null_to_zero("total_exposure_eur").alias("own_exposure"),
            "credit_limit_eur",
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_members"),
        total("own_exposure").alias("group_exposure"),
        F.sum(F.col("credit_limit_eur").cast(TOTAL)).alias("group_limit"),
    )
    return lookup(members.drop("credit_limit_eur"), groups, ["group_id"]).withColumn(
        "group_breach", null_to_false(F.col("group_exposure") > F.col("group_limit"))
    )
