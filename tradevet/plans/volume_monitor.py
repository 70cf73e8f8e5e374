"""Track distinct trade and counterparty counts, using sketches to avoid rescanning deliveries."""

from pyspark.sql import DataFrame

from tradevet.operators.joins import union_all
from tradevet.operators.monitoring import (
    distinct_ids_to_date,
    merge_sketches,
    monthly_sketches,
)
from tradevet.sources.store import TableStore

SKETCHES = "monthly_sketches"


def update_sketches(store: TableStore, bookings: DataFrame, delivery_id: str) -> bool:
    """Merge a delivery into the monthly sketches, or return ``False`` if it was already applied."""
    if store.has_applied(delivery_id):
        return False
    existing = [store.read(SKETCHES)] if SKETCHES in store else []
    with store.commit(delivery_id) as commit:
        commit.replace(
            SKETCHES, merge_sketches(union_all([monthly_sketches(bookings), *existing]))
        )
    return True


def monthly_volumes(store: TableStore) -> DataFrame:
    """Return booking counts and approximate distinct ID counts, per month and to date."""
    return distinct_ids_to_date(store.read(SKETCHES))
