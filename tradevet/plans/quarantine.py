"""Publish trades that pass all row-level rules and quarantine the rest with their failed rules."""

from pyspark.sql import DataFrame

from tradevet.errors import StoreError
from tradevet.operators.checks import fails_any_rule, with_failed_rules
from tradevet.operators.cleaning import clean
from tradevet.parallel import run_concurrently
from tradevet.sources.scratch import materialise
from tradevet.sources.store import TableStore

PUBLISHED = "published_trades"
QUARANTINED = "quarantined_trades"


def publish_with_quarantine(
    bookings: DataFrame, limits: DataFrame, store: TableStore
) -> dict[str, int]:
    """Clean the bookings, atomically overwrite both output tables and return their row counts.

    Nothing is published unless the two row counts sum to the number of clean trades.
    """
    trades = materialise(clean(bookings))
    checked_trades = with_failed_rules(trades, limits)
    outputs = {
        PUBLISHED: checked_trades.filter(~fails_any_rule()).drop("failed_rules"),
        QUARANTINED: checked_trades.filter(fails_any_rule()),
    }
    with store.commit() as commit:
        written = commit.replace_all(outputs)
        expected_count, *row_counts = run_concurrently(
            store.spark, [df.count for df in (trades, *written)]
        )
        if sum(row_counts) != expected_count:
            raise StoreError(
                f"{sum(row_counts)} trades were written, but {expected_count} are clean"
            )
    return dict(zip(outputs, row_counts))
