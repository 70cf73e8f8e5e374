"""Audit trail of field-level changes between consecutive bookings of a trade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.operators.cleaning import TERM_COLUMNS, preference_key, standardise
from tradevet.operators.ordering import Running, with_preceding_aggregates
from tradevet.schemas import TRADE_COLUMNS


def field_changes(bookings: DataFrame) -> DataFrame:
    """Return one row per field that differs from the trade's previous booking.

    Distinct bookings are numbered from the least preferred to the one that cleaning keeps.
    Bookings without an id are excluded, and an identical resubmission produces no changes.
    """
    versions = standardise(bookings.select(*TRADE_COLUMNS)).filter(
        F.col("trade_id") != ""
    )
    oldest_first = [
        F.asc_nulls_first("booking_timestamp"),
        *map(F.desc_nulls_first, TERM_COLUMNS),
    ]
    history = with_preceding_aggregates(
        versions.distinct(),
        ["trade_id"],
        oldest_first,
        earlier=Running.sum(F.lit(1)),
        previous=Running.min(preference_key()),
    )

    def build_change_struct(name: str) -> Column:
        return F.expr(f"""struct('{name}' AS column_name,
                       CAST(previous.{name} AS STRING) AS old_value,
                       CAST({name} AS STRING) AS new_value)""")

    return (
        history.filter(F.col("earlier") > 0)
        .select("*", F.inline(F.array(*map(build_change_struct, TERM_COLUMNS))))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "trade_id",
            (F.col("earlier") + 1).cast("int").alias("booking_no"),
            "column_name",
            "booking_timestamp",
            "old_value",
            "new_value",
        )
    )
