"""Exception lists over staged trades, tagged by failure type for manual remediation.

They use the staged strings as is, and so are broader than the rules that decide a feed's verdict:
dates are compared as strings, an empty repository reference counts as missing, and rows are not
deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import DERIVATIVES
from tradevet.functions.logic import any_of, explode_matching_labels
from tradevet.functions.parsing import as_amount
from tradevet.operators.checks import (
    has_non_positive_notional,
    is_active,
    has_null_mandatory_field,
)
from tradevet.operators.exposure import (
    BREACH_COLUMNS,
    exposure_against_limits,
    is_in_breach,
)
from tradevet.operators.ordering import with_global_row_number
from tradevet.schemas import DATE_COLUMNS


def _failure_type_column(failure_type: str) -> Column:
    return F.lit(failure_type).alias("failure_type")


def null_mandatory_fields(staged: DataFrame) -> DataFrame:
    """Return bookings with a null in a mandatory field."""
    return staged.filter(has_null_mandatory_field()).select(
        "trade_id", _failure_type_column("NULL_MANDATORY_FIELD")
    )


def impossible_date_sequences(staged: DataFrame) -> DataFrame:
    """Return one row per date order violation; a booking with two violations is listed twice."""
    trade_date, value_date, maturity_date = map(F.col, DATE_COLUMNS)
    is_derivative = F.col("instrument_type").isin(*DERIVATIVES)
    violations = {
        "VALUE_DATE_BEFORE_TRADE_DATE": value_date < trade_date,
        "MATURITY_DATE_BEFORE_VALUE_DATE": is_derivative
        & (maturity_date <= value_date),
    }
    invalid = staged.filter(any_of(violations.values()))
    return invalid.select(
        "trade_id",
        *DATE_COLUMNS,
        explode_matching_labels(violations).alias("failure_type")
    )


def negative_notionals(staged: DataFrame) -> DataFrame:
    """Return bookings with a zero or negative notional."""
    amount = as_amount("notional_amount").alias("notional_amount")
    invalid = staged.filter(has_non_positive_notional())
    return invalid.select("trade_id", amount, _failure_type_column("NEGATIVE_NOTIONAL"))


def missing_repository_references(staged: DataFrame) -> DataFrame:
    """Return active bookings whose repository reference is null or empty."""
    ref = F.col("trade_repository_ref")
    return staged.filter(is_active() & (ref.isNull() | (ref == ""))).select(
        "trade_id",
        "trade_date",
        "instrument_type",
        _failure_type_column("MISSING_EMIR_REFERENCE"),
    )


def ranked_limit_breaches(staged: DataFrame, limits: DataFrame) -> DataFrame:
    """Rank limit breaches, largest first, for counterparties with at least one parseable amount."""
    exposures = exposure_against_limits(staged, limits)
    breaches = exposures.filter(is_in_breach() & (F.col("valued_trades") > 0))
    order = [F.desc("breach_amount_eur"), "counterparty_id", "counterparty_name"]
    ranked = with_global_row_number(
        breaches.select(*BREACH_COLUMNS), order, "breach_rank"
    )
    return ranked.select(*BREACH_COLUMNS, "breach_rank")
