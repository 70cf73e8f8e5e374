"""Count violations of the data dictionary's format, domain and key constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import DIRECTIONS, PERMITTED_INSTRUMENTS, STATUSES
from tradevet.functions.logic import null_to_false
from tradevet.functions.parsing import (
    as_amount,
    as_date,
    as_timestamp,
    matches,
    strip_whitespace,
)
from tradevet.operators.checks import with_listed_flag
from tradevet.schemas import CURRENCY_COLUMNS, DATE_COLUMNS, LIMITS, POSITIONS

Constraints = Mapping[tuple[str, str], Column]

_CURRENCY_CODE = "[A-Z]{3}"


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count violations of each constraint, keyed by column and check name, in a single scan.

    A row violates a constraint if the condition is false or null. ``checked`` counts the column's
    non-null values.
    """
    results = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"),
            F.count(column).alias("checked"),
            F.count_if(f"_violates_{index}").alias("violations"),
        )
        for index, (column, check) in enumerate(constraints)
    ]
    flags = {
        f"_violates_{i}": ~null_to_false(is_valid)
        for i, is_valid in enumerate(constraints.values())
    }
    counts = df.withColumns(flags).agg(F.array(*results).alias("results"))
    return counts.select(F.inline("results"))


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count the rows with a duplicate key, reported as a UNIQUE check on the first key column."""
    row_count = F.col("count")
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            F.lit(key_columns[0]).alias("column_name"),
            F.lit("UNIQUE").alias("check_name"),
            F.zeroifnull(F.sum(row_count)).alias("checked"),
            F.zeroifnull(F.sum(F.when(row_count > 1, row_count))).alias("violations"),
        )
    )


def _allow_nulls(constraints: Constraints) -> Constraints:
    return {
        key: F.col(key[0]).isNull() | is_valid for key, is_valid in constraints.items()
    }


def _not_null_constraints(columns: Sequence[str]) -> Constraints:
    return {(name, "NOT_NULL"): F.col(name).isNotNull() for name in columns}


def booking_conformance(bookings: DataFrame, limits: DataFrame) -> DataFrame:
    """Count data dictionary violations per column of the raw feed, including untrimmed values."""
    raw_constraints = {
        ("trade_id", "FORMAT"): matches("trade_id", r"TRD-\d+"),
        **{
            (name, "FORMAT"): matches(name, _CURRENCY_CODE) for name in CURRENCY_COLUMNS
        },
        ("instrument_type", "DOMAIN"): F.col("instrument_type").isin(
            *PERMITTED_INSTRUMENTS
        ),
        ("buy_sell", "DOMAIN"): F.col("buy_sell").isin(*DIRECTIONS),
        ("status", "DOMAIN"): F.col("status").isin(*STATUSES),
        ("clearing_eligible", "DOMAIN"): F.col("clearing_eligible").isin(
            "TRUE", "FALSE"
        ),
    }
    trimmed_constraints = {
        **{(name, "FORMAT"): as_date(name).isNotNull() for name in DATE_COLUMNS},
        ("booking_timestamp", "FORMAT"): as_timestamp("booking_timestamp").isNotNull(),
        ("notional_amount", "RANGE"): as_amount("notional_amount") > 0,
        ("counterparty_id", "REFERENCE"): F.col("is_listed"),
    }
    rules = raw_constraints | {
        (name, check): (F.col(name) == strip_whitespace(name)) & is_valid
        for (name, check), is_valid in trimmed_constraints.items()
    }
    violations = count_violations(
        with_listed_flag(bookings, limits), _allow_nulls(rules)
    )
    return violations.unionByName(
        count_duplicate_keys(bookings.dropna(subset="trade_id"), ["trade_id"])
    )


def check_limit_conformance(limits: DataFrame) -> DataFrame:
    """Count data dictionary violations in the limits table, per check."""
    rules = {
        ("counterparty_id", "FORMAT"): matches("counterparty_id", r"CP\d+"),
        ("credit_limit_eur", "RANGE"): F.col("credit_limit_eur") > 0,
    }
    return count_violations(
        limits, {**_not_null_constraints(LIMITS.names), **_allow_nulls(rules)}
    )


def check_position_conformance(positions: DataFrame, limits: DataFrame) -> DataFrame:
    """Count data dictionary violations in the position snapshots, per check."""
    rules = {
        ("counterparty_id", "REFERENCE"): F.col("is_listed"),
        ("currency", "FORMAT"): matches("currency", _CURRENCY_CODE),
        ("active_trade_count", "RANGE"): F.col("active_trade_count") >= 0,
    }
    constraints = {**_not_null_constraints(POSITIONS.names), **_allow_nulls(rules)}
    duplicates = count_duplicate_keys(
        positions, ["counterparty_id", "currency", "report_date"]
    )
    return count_violations(
        with_listed_flag(positions, limits), constraints
    ).unionByName(duplicates)
