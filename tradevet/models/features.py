"""Shared model features, all derived from a trade's own standardised fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradevet.functions.logic import first_matching_label


def tenor_days() -> Column:
    """Return the number of days from the value date to maturity."""
    return F.datediff("maturity_date", "value_date")


def settlement_days() -> Column:
    """Return the number of days from the trade date to the value date."""
    return F.datediff("value_date", "trade_date")


def booking_hour() -> Column:
    """Return the hour of the day at which the trade was booked."""
    return F.hour("booking_timestamp")


def signed_log(number: Column, base: float = 10.0) -> Column:
    """Apply a sign-preserving log transform that maps 0 to 0."""
    return F.signum(number) * F.log(base, F.abs(number.cast("double")) + 1)


def log_bucket(number: Column, base: float) -> Column:
    """Return the number's signed order of magnitude as an integer bucket."""
    return F.round(signed_log(number, base)).cast("int")


def category(value: Column | str) -> Column:
    """Cast a value to a categorical string, with a separate category for nulls."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit("(missing)"))


def split_by_date(exclusions: dict[str, Column], test_from: date) -> Column:
    """Assign TRAIN or TEST by trade date, so that test trades are later than the training data.

    Rows that match a condition in ``exclusions`` get that condition's label instead.
    """
    return first_matching_label(
        {**exclusions, "TEST": F.col("trade_date") >= F.lit(test_from)}, "TRAIN"
    )
