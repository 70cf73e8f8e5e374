"""Incremental warehouse load. Existing surrogate keys are never changed or reused."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import first_matching_label
from tradevet.functions.times import timestamp_ntz_literal
from tradevet.operators import star
from tradevet.operators.cleaning import (
    is_permitted_instrument,
    filter_permitted_instruments,
)
from tradevet.operators.joins import join_on
from tradevet.operators.sieve import bloom_anti_join
from tradevet.parallel import run_concurrently
from tradevet.plans.trade_book import BOOK_KEY, affected_trades, merge_into_book
from tradevet.plans.warehouse import LAST_CHANGES
from tradevet.schemas import TRADE_COLUMNS
from tradevet.sources.scratch import materialise
from tradevet.sources.store import DELETED, Commit, TableStore


def add_delivery(
    store: TableStore, bookings: DataFrame, delivery_id: str, run_time: datetime
) -> bool:
    """Apply a delivery to the star schema by inserting, updating and deleting fact rows.

    Only trades present in the delivery are read back and rewritten. Reapplying a delivery is a
    no-op that returns ``False``. The counterparty dimension is refreshed only by a full load.
    """
    if store.has_applied(delivery_id):
        return False
    dimensions = {table: store.read(table) for table in star.DIMENSIONS}
    last_key = store.progress["last_key"]
    (existing,) = affected_trades(store, bookings)
    with store.commit(delivery_id) as commit:
        changes = materialise(
            _classify_changes(existing, merge_into_book(commit, bookings, [existing]))
        )
        inserted, updated, deleted = (
            changes.filter(F.col("change_type") == change_type)
            for change_type in ("INSERTED", "UPDATED", "DELETED")
        )
        dimensions = _append_dimension_members(
            commit, dimensions, filter_permitted_instruments(changes)
        )

        existing_facts = materialise(
            store.read(star.FACT, keys_of=updated.union(deleted))
        )
        existing_keys = existing_facts.select("transaction_key", "trade_id")
        keyed_trades = star.with_transaction_keys(inserted, after=last_key).unionByName(
            join_on(updated, existing_keys, BOOK_KEY, null_safe=True),
            allowMissingColumns=True,
        )
        is_new = F.col("transaction_key") > last_key
        upserted_facts = star.build_fact_rows(
            keyed_trades, dimensions, timestamp_ntz_literal(run_time)
        ).withColumn("change_type", F.when(is_new, "INSERTED").otherwise("UPDATED"))
        deleted_facts = join_on(
            existing_facts, deleted, BOOK_KEY, "semi", null_safe=True
        ).withColumn("change_type", F.lit("DELETED"))
        change_log = commit.replace(
            LAST_CHANGES, upserted_facts.unionByName(deleted_facts)
        )
        fact_changes = change_log.withColumn(DELETED, F.col("change_type") == "DELETED")
        commit.upsert(star.FACT, fact_changes.drop("change_type"), BOOK_KEY)
        commit.progress["last_key"] = last_key + inserted.count()
    return True


def _classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new state of each inserted, updated or deleted trade with its ``change_type``."""
    was_visible = F.col("old").isNotNull()
    is_visible = is_permitted_instrument(F.col("instrument_type"))
    change_type = first_matching_label(
        {
            "INSERTED": is_visible & ~was_visible,
            "DELETED": was_visible & ~is_visible,
            "UPDATED": F.col("old") != F.struct(*TRADE_COLUMNS),
        }
    )
    old_state = filter_permitted_instruments(before).select(
        "trade_id", F.struct(*TRADE_COLUMNS).alias("old")
    )
    joined = join_on(after, old_state, BOOK_KEY, null_safe=True)
    return (
        joined.withColumn("change_type", change_type)
        .dropna(subset="change_type")
        .drop("old")
    )


def _append_dimension_members(
    commit: Commit, dimensions: star.Star, trades: DataFrame
) -> star.Star:
    """Append new dates and currencies and return all dimensions with the new rows included."""
    builders = {
        star.DIM_DATE: star.build_date_dimension,
        star.DIM_CURRENCY: star.build_currency_dimension,
    }

    def append_members(table: str) -> DataFrame:
        new_members = commit.append(table, builders[table](trades, dimensions[table]))
        return dimensions[table].unionByName(new_members)

    updated = run_concurrently(
        trades.sparkSession, [partial(append_members, table) for table in builders]
    )
    return {**dimensions, **dict(zip(builders, updated))}


def facts_with_last_change(store: TableStore) -> DataFrame:
    """Return all fact rows with the latest delivery's ``change_type``, including rows it deleted."""
    changed = store.read(LAST_CHANGES)
    unchanged = bloom_anti_join(store.read(star.FACT), changed, ["transaction_key"])
    return unchanged.withColumn("change_type", F.lit("UNCHANGED")).unionByName(changed)
