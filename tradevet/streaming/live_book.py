"""Incrementally maintain the cleaned trades and their aggregate exposure as bookings arrive.

Late bookings are never dropped: the state is the stored trade book, not an expiring window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradevet.operators.cleaning import filter_permitted_instruments
from tradevet.operators.exposure import exposure_deltas, with_breach
from tradevet.operators.joins import union_all
from tradevet.plans.trade_book import upsert_bookings
from tradevet.sources.scratch import materialise
from tradevet.sources.store import DELETED, Commit
from tradevet.streaming.runner import (
    add_stored_totals,
    start_micro_batch_writer,
    sum_by_key,
)

EXPOSURES = "exposures"


def start_trade_book(
    bookings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each trade's preferred booking. Read the result with ``trade_book.current_trades``."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        upsert_bookings(commit, batch)

    return start_micro_batch_writer(bookings, output, process_batch, interval)


def start_limit_monitor(
    bookings: DataFrame, limits: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the trade book along with each counterparty's exposure and breach status.

    A rebooked trade's old contribution is retracted and its new one added, so only the
    counterparties affected by a batch are rewritten.
    """
    key = ["counterparty_id"]

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        previous_bookings, current_bookings = upsert_bookings(commit, batch)
        retractions = [df.withColumn("sign", F.lit(-1)) for df in previous_bookings]
        signed_bookings = union_all(
            [current_bookings.withColumn("sign", F.lit(1)), *retractions]
        )
        deltas = materialise(
            sum_by_key(
                exposure_deltas(filter_permitted_instruments(signed_bookings)), key
            )
        )
        totals = add_stored_totals(commit.store, EXPOSURES, deltas, key, stored=True)
        exposures = with_breach(
            totals, limits.select("counterparty_id", "credit_limit_eur")
        )
        commit.upsert(
            EXPOSURES, exposures.withColumn(DELETED, F.col("active_trades") == 0), key
        )

    return start_micro_batch_writer(bookings, output, process_batch, interval)
