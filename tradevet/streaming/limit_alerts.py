"""Emit an alert whenever a counterparty breaches its limit or clears a breach.

Bookings and limit updates each arrive in ``received_at`` order, and all events with the same
timestamp are applied together. Events are therefore buffered until both streams have passed their
timestamp. Every timestamp in a batch is evaluated, so alerts do not depend on batch boundaries.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradevet.functions.logic import null_to_false
from tradevet.functions.money import null_to_zero, total
from tradevet.functions.times import timestamp_ntz_literal
from tradevet.operators.cleaning import (
    filter_permitted_instruments,
    preference_key,
    split_duplicate_candidates,
    standardise,
)
from tradevet.operators.exposure import exposure_deltas
from tradevet.operators.joins import union_all
from tradevet.operators.limits import RECORD_COLUMNS, to_limit_records, precedence
from tradevet.operators.ordering import Running, with_preceding_aggregates
from tradevet.parallel import run_concurrently
from tradevet.plans.trade_book import affected_trades
from tradevet.schemas import TRADE_COLUMNS
from tradevet.sources.scratch import materialise
from tradevet.sources.store import Commit, TableStore
from tradevet.streaming.runner import advance_watermark, start_micro_batch_writer

ALERTS = "limit_alerts"

_BUFFERED_EVENTS = "held_back_events"
_CURRENT_BOOKINGS = "standing_bookings"
_ACCOUNTS = "counterparty_accounts"
_STREAMS = ("booking", "update")


def start_limit_alerts(
    bookings: DataFrame,
    updates: DataFrame,
    limits: DataFrame,
    output: str,
    interval: str | None = None,
    max_lag: timedelta | None = None,
) -> StreamingQuery:
    """Append a BREACH or CLEARED alert whenever a counterparty's breach status changes.

    ``limits`` holds the initial limits. ``max_lag`` bounds how long an idle stream can block the
    other; events that arrive later are still applied, at the current watermark.
    """
    events = union_all(
        [
            bookings.select("received_at", F.struct(*TRADE_COLUMNS).alias("booking")),
            updates.select("received_at", F.struct(*RECORD_COLUMNS).alias("update")),
        ]
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        watermark = timestamp_ntz_literal(advance_watermark(commit, "open_from"))
        buffered_events = (
            [commit.store.read(_BUFFERED_EVENTS)]
            if _BUFFERED_EVENTS in commit.store
            else []
        )
        new_events = batch.withColumn(
            "received_at", F.greatest("received_at", watermark)
        )
        _apply_events_before(
            union_all([new_events, *buffered_events]),
            _advance_global_watermark(batch, commit, max_lag),
            limits,
            commit,
        )

    return start_micro_batch_writer(events, output, process_batch, interval)


def flush_buffered_events(store: TableStore, limits: DataFrame) -> None:
    """Process all buffered events. Call this at the end of a feed, with the stream stopped."""
    (max_received_at,) = store.read(_BUFFERED_EVENTS).agg(F.max("received_at")).first()
    if max_received_at is not None:
        with store.commit() as commit:
            _apply_events_before(
                store.read(_BUFFERED_EVENTS),
                max_received_at + timedelta.resolution,
                limits,
                commit,
            )


def _advance_global_watermark(
    batch: DataFrame, commit: Commit, max_lag: timedelta | None
) -> datetime:
    """Advance both stream watermarks and return the lower, at most ``max_lag`` behind the other."""
    max_timestamp_exprs = [
        F.max(F.when(F.col(name).isNotNull(), F.col("received_at")))
        for name in _STREAMS
    ]
    min_watermark, max_watermark = sorted(
        advance_watermark(commit, f"newest_{name}", max_received_at)
        for name, max_received_at in zip(
            _STREAMS, batch.agg(*max_timestamp_exprs).first()
        )
    )
    return (
        min_watermark
        if max_lag is None or max_watermark - min_watermark <= max_lag
        else max_watermark - max_lag
    )


def _apply_events_before(
    events: DataFrame, cutoff: datetime, limits: DataFrame, commit: Commit
) -> None:
    """Apply events received before ``cutoff`` to the stored state and buffer the rest."""
    store = commit.store
    is_ready = F.col("received_at") < timestamp_ntz_literal(
        advance_watermark(commit, "open_from", cutoff)
    )
    bookings, updates = (
        events.filter(is_ready & F.col(name).isNotNull()).select(
            "received_at", f"{name}.*"
        )
        for name in _STREAMS
    )
    stored_bookings = affected_trades(store, bookings, _CURRENT_BOOKINGS)
    unique_bookings, duplicate_candidates = map(
        standardise, split_duplicate_candidates(bookings, *stored_bookings)
    )
    trade_timelines = _build_trade_timelines(duplicate_candidates, stored_bookings)
    new_trade_deltas = exposure_deltas(
        filter_permitted_instruments(unique_bookings).withColumn("sign", F.lit(1)),
        "received_at",
    )
    new_limits = updates.select(
        "counterparty_id", "received_at", _ranked_limit_struct()
    )
    changes = materialise(
        union_all(
            [new_trade_deltas, _compute_exposure_deltas(trade_timelines), new_limits]
        )
    )
    if _ACCOUNTS in store:
        accounts = store.read(_ACCOUNTS, keys_of=changes)
    else:
        accounts = to_limit_records(limits).select(
            "counterparty_id", _ranked_limit_struct()
        )
    account_timelines = _build_account_timelines(changes, accounts)

    preferred_bookings = trade_timelines.groupBy("trade_id").agg(
        F.min("booking").alias("booking")
    )
    current_bookings = preferred_bookings.unionByName(
        unique_bookings.select("trade_id", preference_key().alias("booking"))
    )
    balances = account_timelines.groupBy("counterparty_id").agg(*_account_aggregates())
    run_concurrently(
        store.spark,
        [
            lambda: commit.append(ALERTS, _build_alerts(account_timelines)),
            lambda: commit.upsert(
                _CURRENT_BOOKINGS, current_bookings, ["trade_id"], regroup=False
            ),
            lambda: commit.upsert(_ACCOUNTS, balances, ["counterparty_id"]),
            lambda: commit.replace(_BUFFERED_EVENTS, events.filter(~is_ready)),
        ],
    )


def _build_trade_timelines(
    standardised_bookings: DataFrame, stored_bookings: list[DataFrame]
) -> DataFrame:
    """Return the preferred ``booking`` per trade and timestamp.

    ``standing`` holds the booking in effect before that timestamp. Rows from ``stored_bookings``
    have a null timestamp and sort first.
    """
    keyed_bookings = standardised_bookings.select(
        "trade_id", "received_at", preference_key().alias("booking")
    )
    preferred_bookings = keyed_bookings.groupBy("trade_id", "received_at").agg(
        F.min("booking").alias("booking")
    )
    timelines = union_all([preferred_bookings, *stored_bookings])
    return with_preceding_aggregates(
        timelines, ["trade_id"], ["received_at"], standing=Running.min("booking")
    )


def _compute_exposure_deltas(trade_timelines: DataFrame) -> DataFrame:
    """Return deltas that add each superseding booking's exposure and retract the previous one's."""
    supersedes_current = F.col("received_at").isNotNull() & ~null_to_false(
        F.col("standing") <= F.col("booking")
    )
    signed_terms = F.array(
        F.struct(F.col("booking").alias("terms"), F.lit(1).alias("sign")),
        F.struct(F.col("standing").alias("terms"), F.lit(-1).alias("sign")),
    )
    signed_bookings = trade_timelines.filter(supersedes_current).select(
        "received_at", F.inline(signed_terms)
    )
    return exposure_deltas(
        filter_permitted_instruments(signed_bookings.select("*", "terms.*")),
        "received_at",
    )


def _ranked_limit_struct() -> Column:
    """Build a limit struct that sorts by precedence, so the maximum is the effective limit."""
    amount = F.when(~F.col("is_revoked"), F.col("credit_limit_eur"))
    return F.struct(precedence().alias("precedence"), amount.alias("amount")).alias(
        "limit"
    )


def _account_aggregates() -> list[Column]:
    return [
        total("total_exposure_eur").alias("total_exposure_eur"),
        F.max("limit").alias("limit"),
    ]


def _build_account_timelines(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the net change per counterparty and timestamp, with the prior exposure and limit."""
    grouped_changes = union_all([changes, accounts]).groupBy(
        "counterparty_id", "received_at"
    )
    return with_preceding_aggregates(
        grouped_changes.agg(*_account_aggregates()),
        ["counterparty_id"],
        ["received_at"],
        exposure_before=Running.sum("total_exposure_eur"),
        limit_before=Running.max("limit"),
    )


def _build_alerts(account_timelines: DataFrame) -> DataFrame:
    def is_in_breach(exposure: Column, limit: Column) -> Column:
        return null_to_false((limit >= 0) & (exposure > limit))

    exposure = null_to_zero(F.col("exposure_before") + F.col("total_exposure_eur"))
    limit = F.greatest("limit_before", "limit")["amount"]
    was_in_breach = is_in_breach(F.col("exposure_before"), F.col("limit_before.amount"))
    status_changed = F.col("received_at").isNotNull() & (
        is_in_breach(exposure, limit) != was_in_breach
    )
    return account_timelines.filter(status_changed).select(
        "counterparty_id",
        F.col("received_at").alias("alert_at"),
        F.when(was_in_breach, "CLEARED").otherwise("BREACH").alias("alert"),
        exposure.alias("total_exposure_eur"),
        limit.alias("credit_limit_eur"),
    )
