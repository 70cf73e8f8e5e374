"""Alerts for active trades whose repository reference has not arrived by the deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradevet.functions.logic import null_to_false
from tradevet.functions.times import timestamp_ntz_literal
from tradevet.operators.checks import is_active
from tradevet.operators.cleaning import strip_text
from tradevet.parallel import run_concurrently
from tradevet.session import (
    ROCKSDB_SNAPSHOT_DEFAULTS,
    ROCKSDB_STATE_DEFAULTS,
    temporary_defaults,
)
from tradevet.sources.scratch import materialise
from tradevet.sources.store import Commit
from tradevet.streaming.runner import advance_watermark, start_micro_batch_writer

ALERTS = "deadline_alerts"
PENDING = "pending_deadlines"


def start_deadline_alerts(
    bookings: DataFrame,
    output: str,
    interval: str | None = None,
    allowed: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Emit a MISSING alert when a trade is still unreported more than ``allowed`` after activation.

    The alert changes to LATE if the trade is reported afterwards. Bookings must arrive in
    ``received_at`` order. That column also drives the watermark, so a deadline expires even if its
    trade gets no further bookings. Spark's state store tracks each trade's first activation and
    first reference; only pending deadlines are re-evaluated in every batch.
    """
    received_at = F.col("received_at")
    trade_timestamps = (
        strip_text(bookings, ["trade_id", "status", "trade_repository_ref"])
        .groupBy("trade_id")
        .agg(
            F.min(F.when(is_active(), received_at)).alias("active_at"),
            F.min(F.when(F.col("trade_repository_ref") != "", received_at)).alias(
                "reported_at"
            ),
            F.max(received_at).alias("last_heard"),
        )
        .withColumn("deadline", F.col("active_at") + F.lit(allowed))
    )
    state_store_conf = ROCKSDB_STATE_DEFAULTS if interval else ROCKSDB_SNAPSHOT_DEFAULTS
    with temporary_defaults(bookings.sparkSession, state_store_conf):
        return start_micro_batch_writer(
            trade_timestamps, output, _raise_alerts, interval
        )


def _raise_alerts(batch: DataFrame, commit: Commit) -> None:
    store = commit.store
    updated_trades = materialise(batch)
    watermark = advance_watermark(
        commit, "clock", updated_trades.agg(F.max("last_heard")).first()[0]
    )

    candidates = updated_trades.select(
        "trade_id", "active_at", "deadline", "reported_at"
    )
    if PENDING in store:
        candidates = candidates.unionByName(
            store.read(PENDING).join(updated_trades, "trade_id", "left_anti")
        )
    deadline = F.col("deadline")
    reported_at = F.col("reported_at")
    unmet_deadlines = candidates.filter(
        (F.col("trade_id") != "") & ~null_to_false(reported_at <= deadline)
    )
    outcome = F.when(reported_at.isNull(), "MISSING").otherwise("LATE")
    overdue = unmet_deadlines.filter(
        deadline < timestamp_ntz_literal(watermark)
    ).withColumn("outcome", outcome)
    run_concurrently(
        store.spark,
        [
            lambda: commit.upsert(ALERTS, overdue, ["trade_id"]),
            lambda: commit.replace(
                PENDING,
                unmet_deadlines.filter(deadline >= timestamp_ntz_literal(watermark)),
            ),
        ],
    )
