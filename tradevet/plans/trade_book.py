"""Maintain a table of clean trades incrementally, one delivery at a time.

A trade is soft-deleted if the instrument in its preferred booking is not permitted. That booking
is retained as a tombstone, so an older, late-arriving booking cannot restore the trade.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.functions.parsing import as_text
from tradevet.operators.cleaning import (
    count_bookings_per_trade,
    is_permitted_instrument,
    merge_bookings,
)
from tradevet.sources.files import COMPACT_CODEC
from tradevet.sources.scratch import materialise
from tradevet.sources.store import DELETED, Commit, TableStore

BOOK = "trade_book"
BOOK_KEY = ("trade_id",)


def build_book_entries(
    bookings: DataFrame,
    *existing: DataFrame,
    one_pass: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Merge the bookings with existing rows, marking trades in disallowed instruments as deleted."""
    merged = merge_bookings(bookings, *existing, one_pass=one_pass, counts=counts)
    return merged.withColumn(
        DELETED, ~is_permitted_instrument(F.col("instrument_type"))
    )


def affected_trades(
    store: TableStore,
    bookings: DataFrame,
    table: str = BOOK,
    *,
    counts: DataFrame | None = None,
) -> list[DataFrame]:
    """Return existing rows for the bookings' trade IDs, or an empty list if the table is missing."""
    trade_ids = (
        bookings.select(as_text("trade_id").alias("trade_id"))
        if counts is None
        else counts
    )
    return [
        materialise(df)
        for df in store.matching(table, trade_ids, stored=counts is not None)
    ]


def merge_into_book(
    commit: Commit,
    bookings: DataFrame,
    existing: list[DataFrame],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Upsert and return the new state of the affected trades, including rejected ones."""
    entries = build_book_entries(bookings, *existing, counts=counts)
    return commit.upsert(BOOK, entries, BOOK_KEY, regroup=False)


def upsert_bookings(
    commit: Commit, bookings: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Upsert the bookings and return their :func:`affected_trades` and the trades' new state.

    Per-trade booking counts are computed once for both the book lookup and duplicate detection.
    """
    store = commit.store
    counts = (
        materialise(count_bookings_per_trade(bookings), COMPACT_CODEC)
        if BOOK in store
        else None
    )
    existing = affected_trades(store, bookings, counts=counts)
    return existing, merge_into_book(commit, bookings, existing, counts)


def apply_delivery(store: TableStore, bookings: DataFrame, delivery_id: str) -> bool:
    """Merge a delivery into the trade book, or return ``False`` if it was already applied."""
    if store.has_applied(delivery_id):
        return False
    with store.commit(delivery_id) as commit:
        merge_into_book(commit, bookings, affected_trades(store, bookings))
    return True


def current_trades(store: TableStore) -> DataFrame:
    """Return the clean trades from all applied deliveries with their ``bookings_seen`` counts."""
    return store.read(BOOK)
