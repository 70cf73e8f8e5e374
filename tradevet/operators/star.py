"""Star schema builders: a trade fact table and four dimensions with dense surrogate keys."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradevet.domain import (
    CURRENCY_REGIONS,
    DEFAULT_REGION,
    DERIVATIVES,
    INSTRUMENT_CLASSES,
)
from tradevet.functions.money import total
from tradevet.functions.parsing import as_amount, as_flag
from tradevet.operators.joins import lookup_each, lookup_each_partial_broadcast
from tradevet.operators.ordering import with_global_row_number
from tradevet.parallel import run_concurrently
from tradevet.schemas import CURRENCY_COLUMNS, DATE_COLUMNS, LIMITS

DIM_COUNTERPARTY = "DIM_COUNTERPARTY"
DIM_INSTRUMENT = "DIM_INSTRUMENT"
DIM_DATE = "DIM_DATE"
DIM_CURRENCY = "DIM_CURRENCY"
FACT = "FACT_TRANSACTIONS"
DIMENSIONS = (DIM_COUNTERPARTY, DIM_INSTRUMENT, DIM_DATE, DIM_CURRENCY)
STAR_TABLES = (*DIMENSIONS, FACT)

# Sentinel foreign key for missing or unknown values. No dimension has a row with this key.
NO_MATCH = 0

Star = Mapping[str, DataFrame]


class DimensionLink(NamedTuple):
    """Mapping from a trade column to a dimension's natural key and surrogate key."""

    column: str
    dimension: str
    natural: str
    surrogate: str


FOREIGN_KEYS = {
    "trade_date_key": DimensionLink("trade_date", DIM_DATE, "full_date", "date_key"),
    "value_date_key": DimensionLink("value_date", DIM_DATE, "full_date", "date_key"),
    "counterparty_key": DimensionLink(
        "counterparty_id", DIM_COUNTERPARTY, "counterparty_id", "counterparty_key"
    ),
    "instrument_key": DimensionLink(
        "instrument_type", DIM_INSTRUMENT, "instrument_type", "instrument_key"
    ),
    "currency_key": DimensionLink(
        "notional_currency", DIM_CURRENCY, "currency_code", "currency_key"
    ),
}
_NOT_IN_FACT = ("maturity_date", "base_currency", "quote_currency", "source_system")


def build_counterparty_dimension(limits: DataFrame) -> DataFrame:
    """Build the dimension of all approved counterparties, traded or not, keyed in ID order."""
    return with_global_row_number(
        limits.select(*LIMITS.names), ["counterparty_id"], "counterparty_key"
    )


def build_instrument_dimension(spark: SparkSession) -> DataFrame:
    """Build the dimension of permitted instruments. Only derivatives are eligible for clearing."""
    members = [
        F.struct(
            F.lit(key).cast("bigint").alias("instrument_key"),
            F.lit(instrument).alias("instrument_type"),
            F.lit(asset_class).alias("instrument_class"),
            F.lit(instrument in DERIVATIVES).alias("is_derivative"),
            F.lit(instrument in DERIVATIVES).alias("clearing_eligible"),
        )
        for key, (instrument, asset_class) in enumerate(
            INSTRUMENT_CLASSES.items(), start=1
        )
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*members)))


def _distinct_values(
    trades: DataFrame, columns: tuple[str, ...], output_column: str
) -> DataFrame:
    return (
        trades.select(F.explode(F.array(*columns)).alias(output_column))
        .dropna()
        .distinct()
    )


def _new_members(
    values: DataFrame, known: DataFrame | None, key: str
) -> tuple[DataFrame, int]:
    """Return the values missing from an existing dimension and its maximum surrogate key."""
    if known is None:
        return values, 0
    (natural_key,) = values.columns
    joined = values.join(known.select(natural_key, key), natural_key, "left")
    return (
        joined.filter(F.col(key).isNull()).drop(key),
        known.agg(F.max(key)).first()[0] or 0,
    )


def build_date_dimension(
    trades: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Build the dimension of dates in the trades, with calendar attributes, keyed in date order.

    If an existing dimension is passed as ``known``, return only the new rows. Weeks are ISO weeks,
    and ``is_business_day`` ignores holidays. The unpartitioned window is safe because it holds at
    most one row per calendar day.
    """
    distinct_dates = _distinct_values(trades, DATE_COLUMNS, "full_date")
    new_dates, max_key = _new_members(distinct_dates, known, "date_key")
    full_date = F.col("full_date")
    return new_dates.select(
        (F.row_number().over(Window.orderBy(full_date)).cast("bigint") + max_key).alias(
            "date_key"
        ),
        full_date,
        F.year(full_date).alias("year"),
        F.quarter(full_date).alias("quarter"),
        F.month(full_date).alias("month"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.weekofyear(full_date).alias("week"),
        F.date_format(full_date, "EEEE").alias("day_of_week"),
        (F.weekday(full_date) < 5).alias("is_business_day"),
    )


def build_currency_dimension(
    trades: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Build the dimension of currency codes in the trades, valid or not, keyed in code order.

    If an existing dimension is passed as ``known``, return only the new rows.
    """
    distinct_codes = _distinct_values(trades, CURRENCY_COLUMNS, "currency_code")
    new_codes, max_key = _new_members(distinct_codes, known, "currency_key")
    code = F.col("currency_code")
    regions = [
        F.when(code == currency, region)
        for currency, region in CURRENCY_REGIONS.items()
    ]
    return with_global_row_number(
        new_codes, [code], "currency_key", after=max_key
    ).withColumns(
        {"currency_name": code, "region": F.coalesce(*regions, F.lit(DEFAULT_REGION))}
    )


def build_dimensions(
    trades: DataFrame, limits: DataFrame, save: Callable[[str, DataFrame], DataFrame]
) -> Star:
    """Build the four dimensions concurrently. ``save`` writes one and returns the stored rows."""
    spark = trades.sparkSession
    build_actions = [
        lambda: save(DIM_COUNTERPARTY, build_counterparty_dimension(limits)),
        lambda: save(DIM_INSTRUMENT, build_instrument_dimension(spark)),
        lambda: save(DIM_DATE, build_date_dimension(trades)),
        lambda: save(DIM_CURRENCY, build_currency_dimension(trades)),
    ]
    return dict(zip(DIMENSIONS, run_concurrently(spark, build_actions)))


def with_transaction_keys(trades: DataFrame, after: int = 0) -> DataFrame:
    """Drop columns the fact table does not need and add surrogate keys, latest booking first."""
    latest_first = [
        F.desc_nulls_last("booking_timestamp"),
        F.desc_nulls_last("trade_id"),
    ]
    return with_global_row_number(
        trades.drop(*_NOT_IN_FACT), latest_first, "transaction_key", after
    )


def with_dimension_keys(trades: DataFrame, star: Star) -> DataFrame:
    """Add the fact table's five foreign keys, using ``NO_MATCH`` for null or unknown values."""
    key_lookups = {
        column: star[dimension]
        .select(natural_key, surrogate_key)
        .toDF(column, foreign_key)
        for foreign_key, (
            column,
            dimension,
            natural_key,
            surrogate_key,
        ) in FOREIGN_KEYS.items()
    }
    return lookup_each_partial_broadcast(trades, key_lookups).fillna(
        NO_MATCH, subset=list(FOREIGN_KEYS)
    )


def build_fact_rows(
    keyed_trades: DataFrame, star: Star, load_time: Column
) -> DataFrame:
    """Build fact rows from trades that have a ``transaction_key``. No FX conversion is applied."""
    return with_dimension_keys(keyed_trades, star).select(
        "transaction_key",
        "trade_id",
        *FOREIGN_KEYS,
        "notional_amount",
        as_amount("notional_amount").alias("notional_amount_eur"),
        "buy_sell",
        "status",
        "trade_repository_ref",
        as_flag("clearing_eligible").alias("clearing_eligible"),
        load_time.alias("load_timestamp"),
    )


def with_dimension_attributes(
    facts: DataFrame,
    star: Star,
    *,
    in_place: bool = False,
    **columns_by_key: Sequence[Column | str]
) -> DataFrame:
    """Join the requested dimension columns to the facts on each given foreign key.

    ``in_place`` uses ``lookup_each_partial_broadcast``, which is worthwhile when most fact rows
    are retained in full downstream.
    """
    attribute_lookups = {}
    for key, columns in columns_by_key.items():
        link = FOREIGN_KEYS[key]
        attribute_lookups[key] = star[link.dimension].select(
            F.col(link.surrogate).alias(key), *columns
        )
    return (lookup_each_partial_broadcast if in_place else lookup_each)(
        facts, attribute_lookups
    )


def denormalise(star: Star, *, in_place: bool = False) -> DataFrame:
    """Join the fact table to its dimensions to produce a flat view for dashboards.

    See :func:`with_dimension_attributes` for ``in_place``.
    """
    clearing_eligible = F.col("clearing_eligible").alias("instrument_clearing_eligible")
    return with_dimension_attributes(
        star[FACT],
        star,
        in_place=in_place,
        trade_date_key=[F.col("full_date").alias("trade_date")],
        value_date_key=[F.col("full_date").alias("value_date")],
        counterparty_key=["counterparty_name"],
        currency_key=["currency_code"],
        instrument_key=[
            "instrument_type",
            "instrument_class",
            "is_derivative",
            clearing_eligible,
        ],
    )


def dashboard_cube(star: Star) -> DataFrame:
    """Build a cube of trade counts and notional by month, instrument class and currency region.

    The fact table is pre-aggregated to one row per cell and counterparty, so only those rows are
    expanded into the cube's eight grouping sets.
    """
    cube_columns = ("trade_month", "instrument_class", "region")
    month = F.substring(F.col("full_date").cast("string"), 1, 7).alias("trade_month")
    enriched_facts = with_dimension_attributes(
        star[FACT],
        star,
        trade_date_key=[month],
        instrument_key=["instrument_class"],
        currency_key=["region"],
    )
    pre_aggregated = (
        enriched_facts.fillna("UNKNOWN", subset=list(cube_columns))
        .groupBy(*cube_columns, "counterparty_key")
        .agg(
            F.count("*").alias("trades"), total("notional_amount_eur").alias("notional")
        )
    )
    is_matched = F.col("counterparty_key") != NO_MATCH
    return (
        pre_aggregated.cube(*cube_columns)
        .agg(
            F.sum("trades").alias("trades"),
            total("notional").alias("notional_total"),
            F.count_distinct(F.when(is_matched, F.col("counterparty_key"))).alias(
                "counterparties"
            ),
            F.sum(F.when(is_matched, 0).otherwise(F.col("trades"))).alias(
                "unmatched_trades"
            ),
        )
        .fillna("ALL", subset=list(cube_columns))
    )
