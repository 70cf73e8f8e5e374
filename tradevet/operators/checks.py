"""Row-level validation checks for bookings, shared by batch rules, monitors and streams.

Each condition is true for a failing row. It accepts raw strings as well as cleaned, typed columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import DERIVATIVES, MANDATORY_COLUMNS, PERMITTED_INSTRUMENTS
from tradevet.functions.logic import any_of, null_to_false, concat_matching_labels
from tradevet.functions.parsing import (
    is_dated_before,
    is_zero_or_negative,
    strip_whitespace,
)
from tradevet.operators.joins import lookup, flag_matching_keys

ROW_RULE_IDS = ("V1", "V2", "V3", "V4", "V5", "V6", "V13")


def is_active() -> Column:
    """True if the trade is active, meaning it counts towards exposure and must be reported."""
    return F.col("status") == "ACTIVE"


def has_null_mandatory_field(columns: Sequence[str] = MANDATORY_COLUMNS) -> Column:
    """True if any of the columns is null. Empty or unparseable strings are non-null and pass."""
    return any_of(F.col(name).isNull() for name in columns)


def has_unknown_instrument(permitted: Sequence[str] = PERMITTED_INSTRUMENTS) -> Column:
    """True if the trimmed instrument type is null or not in the permitted list."""
    return ~null_to_false(strip_whitespace("instrument_type").isin(*permitted))


def has_unlisted_counterparty() -> Column:
    """True if the counterparty is null or not approved. Requires :func:`with_listed_flag`."""
    return ~F.col("is_listed")


def settles_before_trade_date() -> Column:
    """True if the value date is before the trade date."""
    return is_dated_before("value_date", "trade_date")


def matures_too_early() -> Column:
    """True if a derivative matures on or before its value date. Deposits may have zero tenor."""
    is_derivative = F.col("instrument_type").isin(*DERIVATIVES)
    return is_derivative & is_dated_before(
        "maturity_date", "value_date", or_same_day=True
    )


def has_non_positive_notional() -> Column:
    """True if the notional is zero or negative. Non-numeric strings pass."""
    return is_zero_or_negative("notional_amount")


def is_unreported() -> Column:
    """True if an active trade has no trade repository reference."""
    return is_active() & F.col("trade_repository_ref").isNull()


def with_listed_flag(
    df: DataFrame, limits: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Add ``is_listed``: whether ``counterparty_id`` exactly matches an id in the limits table.

    With ``in_place``, the ids are looked up in a separate pass first, which suits rows that are
    wide and cheap to read; see ``flag_matching_keys``.
    """
    if in_place:
        return flag_matching_keys(df, limits, "counterparty_id", "is_listed")
    listed_ids = limits.select("counterparty_id", F.lit(True).alias("is_listed"))
    flagged = lookup(df, listed_ids, ["counterparty_id"])
    return flagged.withColumn("is_listed", null_to_false(F.col("is_listed")))


def with_failed_rules(
    bookings: DataFrame, limits: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Add ``failed_rules``: the comma-separated ids of the row-level rules that the booking fails.

    See :func:`with_listed_flag` for ``in_place``.
    """
    conditions = (
        has_null_mandatory_field(),
        has_unknown_instrument(),
        has_unlisted_counterparty(),
        settles_before_trade_date(),
        matures_too_early(),
        has_non_positive_notional(),
        is_unreported(),
    )
    rules = dict(zip(ROW_RULE_IDS, conditions, strict=True))
    # Evaluate these rules before the lookup, so it shuffles flags instead of their input columns.
    flags = {rule_id: f"_fails_{rule_id}" for rule_id in rules if rule_id != "V3"}
    flagged = bookings.withColumns(
        {flag: rules[rule_id] for rule_id, flag in flags.items()}
    )
    failed_rules = concat_matching_labels(
        rules | {rule_id: F.col(flag) for rule_id, flag in flags.items()}
    )
    validated = with_listed_flag(flagged, limits, in_place=in_place).withColumn(
        "failed_rules", failed_rules
    )
    return validated.drop("is_listed", *flags.values())


def fails_any_rule() -> Column:
    """True if :func:`with_failed_rules` recorded at least one failure for the row."""
    return F.col("failed_rules") != ""


def explode_failed_rules(validated: DataFrame, *columns: str) -> DataFrame:
    """Explode ``failed_rules`` into one row per failure, with ``rule_id`` and the given columns."""
    rule_ids = F.when(fails_any_rule(), F.split("failed_rules", ","))
    return validated.select(F.explode(rule_ids).alias("rule_id"), *columns)
