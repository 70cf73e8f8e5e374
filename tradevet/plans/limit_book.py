"""Maintain a table of current credit limits from approvals and revocations.

The table's directory can be passed to any job as the limits feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.operators.joins import union_all
from tradevet.operators.limits import (
    to_limit_records,
    build_limit_history,
    get_latest_records,
)
from tradevet.sources.feeds import LIMIT_FEED, require_unique_counterparties
from tradevet.sources.store import DELETED, TableStore

HISTORY = "limit_history"
_KEY = ("counterparty_id",)


def initialise_limit_book(store: TableStore, limits: DataFrame) -> None:
    """Create the limit book from ``limits`` if it does not already exist."""
    if LIMIT_FEED.table not in store:
        require_unique_counterparties(limits)
        with store.commit() as commit:
            commit.replace(LIMIT_FEED.table, to_limit_records(limits), _KEY)


def apply_updates(store: TableStore, updates: DataFrame, delivery_id: str) -> bool:
    """Upsert a batch of limit updates, or return ``False`` if the delivery was already applied."""
    if store.has_applied(delivery_id):
        return False
    existing = store.matching(LIMIT_FEED.table, updates)
    latest_records = get_latest_records(
        union_all([to_limit_records(updates), *existing])
    )
    with store.commit(delivery_id) as commit:
        commit.upsert(
            LIMIT_FEED.table,
            latest_records.withColumn(DELETED, F.col("is_revoked")),
            _KEY,
        )
    return True


def publish_history(store: TableStore, limits: DataFrame, updates: DataFrame) -> None:
    """Overwrite the effective-dated limit history used to audit past decisions."""
    with store.commit() as commit:
        commit.replace(HISTORY, build_limit_history(limits, updates))


def current_limits(store: TableStore) -> DataFrame:
    """Return the latest limit record for each currently approved counterparty."""
    return store.read(LIMIT_FEED.table).drop("is_revoked")
