"""Validate bookings as they arrive: row-level failures and daily quality metrics per source."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradevet.functions.logic import null_to_false
from tradevet.functions.parsing import as_text, as_timestamp
from tradevet.operators.checks import fails_any_rule, with_failed_rules
from tradevet.parallel import run_concurrently
from tradevet.sources.scratch import materialise
from tradevet.sources.store import DESTINATION_COLUMN, Commit
from tradevet.streaming.runner import add_stored_totals, start_micro_batch_writer

EXCEPTIONS = "exceptions"
ACCEPTED = "accepted_bookings"
DAILY_QUALITY = "daily_quality"
LATE_BOOKINGS = "late_bookings"


def start_screening(
    bookings: DataFrame, limits: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row-level rule violation to ``EXCEPTIONS`` and valid bookings to ``ACCEPTED``."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        failed_rule_ids = F.when(fails_any_rule(), F.split("failed_rules", ","))
        validated = with_failed_rules(batch, limits, in_place=True)
        exploded = validated.withColumn("rule_id", F.explode_outer(failed_rule_ids))
        destination = F.when(F.col("rule_id").isNull(), ACCEPTED).otherwise(EXCEPTIONS)
        commit.append_split(
            exploded.select(
                "rule_id", *batch.columns, destination.alias(DESTINATION_COLUMN)
            ),
            {
                EXCEPTIONS: ["rule_id", "trade_id", "source_system", "received_at"],
                ACCEPTED: batch.columns,
            },
        )

    return start_micro_batch_writer(bookings, output, process_batch, interval)


def start_daily_quality(
    bookings: DataFrame,
    limits: DataFrame,
    output: str,
    interval: str | None = None,
    grace: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Count on-time, failing and late bookings per booking date and source system.

    The cutoff for each day is ``grace`` after it ends. Late bookings are counted separately and
    written to ``LATE_BOOKINGS``. Lateness is based on each row's arrival time rather than a
    watermark, which would drop late rows and make the results depend on batch boundaries.
    """
    key = ("booking_date", "source_system")
    booking_date = as_timestamp("booking_timestamp").cast("date")
    cutoff = booking_date.cast("timestamp_ntz") + F.lit(timedelta(days=1) + grace)
    is_late = null_to_false(F.col("received_at") >= cutoff)

    def upsert_daily_counts(batch: DataFrame, commit: Commit) -> None:
        is_late_col = F.col("is_late")
        counts = materialise(
            with_failed_rules(batch.withColumn("is_late", is_late), limits)
            .groupBy(booking_date.alias(key[0]), as_text("source_system").alias(key[1]))
            .agg(
                F.count_if(~is_late_col).alias("on_time"),
                F.count_if(~is_late_col & fails_any_rule()).alias("failing"),
                F.count_if(is_late_col).alias("late"),
            )
        )
        commit.upsert(
            DAILY_QUALITY,
            add_stored_totals(commit.store, DAILY_QUALITY, counts, key),
            key,
        )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        append_late_bookings = partial(
            commit.append, LATE_BOOKINGS, batch.filter(is_late)
        )
        run_concurrently(
            batch.sparkSession,
            [partial(upsert_daily_counts, batch, commit), append_late_bookings],
        )

    return start_micro_batch_writer(bookings, output, process_batch, interval)
