"""Exact monetary arithmetic. Decimals keep sums independent of how the rows are partitioned."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradevet.schemas import TOTAL


def null_to_zero(amount: Column | str) -> Column:
    """Cast the amount to ``TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the amounts as ``TOTAL`` to avoid overflow, returning 0 if there are none."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return null_to_zero(F.sum(column.cast(TOTAL)))


def convert_currency(amount: Column, rate: Column) -> Column:
    """Multiply the amount by the exchange rate and round to cents, with ties away from zero."""
    return F.round(amount * rate, 2).cast(TOTAL)


def exceeds_tolerance(actual: Column, expected: Column, tolerance: Decimal) -> Column:
    """Check whether ``actual`` differs from ``expected`` by more than the relative tolerance.

    Both sides are scaled by integers, so the boundary is exact for any tolerance.
    """
    numerator, denominator = tolerance.as_integer_ratio()
    return F.abs(actual - expected) * denominator > F.abs(expected) * numerator


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
