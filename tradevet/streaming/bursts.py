"""Detect bursts of resent trades using session windows over arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradevet.functions.logic import first_matching_label
from tradevet.functions.parsing import as_text
from tradevet.functions.times import event_time, timestamp_ntz_literal
from tradevet.operators.joins import union_all
from tradevet.session import SESSION_WINDOW_DEFAULTS, temporary_defaults
from tradevet.sources.scratch import materialise
from tradevet.sources.store import DESTINATION_COLUMN, Commit, TableStore
from tradevet.streaming.runner import (
    advance_watermark,
    get_checkpoint_path,
    start_micro_batch_writer,
)

CLOSED_BURSTS = "closed_bursts"
OUT_OF_ORDER = "out_of_order_bookings"
# Keep batches small: each trade in a batch holds session state on the heap until the next batch.
BATCH_BYTES = 256 * 2**20

_BURST_COLUMNS = ("trade_id", "first_received", "last_received", "bookings")


def start_burst_detection(
    bookings: DataFrame,
    output: str,
    interval: str | None = None,
    max_gap: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Write each burst once, after ``max_gap`` passes with no new booking for its trade.

    Only open bursts are kept in state, so bookings should arrive in ``received_at`` order. A
    booking older than one from an earlier batch may go uncounted if its burst has already closed.
    All out-of-order bookings are written to the ``OUT_OF_ORDER`` table.
    """
    arrivals = bookings.select(
        as_text("trade_id").alias("trade_id"), "received_at"
    ).filter(F.col("trade_id") != "")
    sessions = (
        arrivals.withColumn("arrival", event_time(F.col("received_at")))
        # The delay keeps the session open for a booking exactly max_gap after the previous one.
        .withWatermark("arrival", "1 second")
        .groupBy(
            "trade_id",
            F.session_window("arrival", f"{max_gap.total_seconds():f} seconds"),
        )
        .agg(F.min("received_at"), F.max("received_at"), F.count("*"))
        .drop("session_window")
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        materialised_batch = materialise(batch)
        routing_conditions = {
            CLOSED_BURSTS: F.col("bookings").isNotNull(),
            OUT_OF_ORDER: F.col("received_at")
            < timestamp_ntz_literal(advance_watermark(commit, "clock")),
        }
        routed = materialised_batch.withColumn(
            DESTINATION_COLUMN, first_matching_label(routing_conditions)
        ).dropna(subset=DESTINATION_COLUMN)
        commit.append_split(
            routed, {CLOSED_BURSTS: _BURST_COLUMNS, OUT_OF_ORDER: arrivals.columns}
        )
        advance_watermark(
            commit, "clock", materialised_batch.agg(F.max("received_at")).first()[0]
        )

    bursts_and_arrivals = union_all([_sessions_to_bursts(sessions), arrivals])
    with temporary_defaults(bookings.sparkSession, SESSION_WINDOW_DEFAULTS):
        return start_micro_batch_writer(
            bursts_and_arrivals, output, process_batch, interval, output_mode="append"
        )


def _sessions_to_bursts(sessions: DataFrame) -> DataFrame:
    return sessions.toDF(*_BURST_COLUMNS).filter(F.col("bookings") > 1)


def read_open_bursts(store: TableStore) -> DataFrame:
    """Read the bursts still open as of the last committed batch from Spark's state store."""
    reader = store.spark.read.format("statestore").option(
        "batchId", store.progress["batch_id"]
    )
    return _sessions_to_bursts(
        reader.load(get_checkpoint_path(store.root))
        .select("value.*")
        .drop("session_window")
    )


def read_all_bursts(store: TableStore) -> DataFrame:
    """Return the union of closed and open bursts."""
    return store.read(CLOSED_BURSTS).unionByName(read_open_bursts(store))
