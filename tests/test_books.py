"""Test incrementally loaded tables for idempotency, crash recovery and late-arriving data."""

from datetime import date

import pytest

from tests.builders import (
    to_multiset,
    make_booking,
    bookings,
    make_df,
    limit,
    limits,
    make_rebooking,
    crash_before_commit,
    update,
)
from tradevet.errors import StoreError
from tradevet.operators.cleaning import clean
from tradevet.plans import exception_register, limit_book, quarantine, trade_book
from tradevet.schemas import LIMIT_UPDATES
from tradevet.sources.feeds import read_limits


def test_excluded_trade_is_restored_only_by_newer_valid_booking(spark, store):
    def apply_batch(batch_id, record):
        trade_book.apply_delivery(store, bookings(spark, record), batch_id)
        return to_multiset(trade_book.current_trades(store), "status", "bookings_seen")

    latest_booking = make_booking(
        booking_timestamp="2026-04-01T00:00:00", status="SETTLED"
    )
    assert not apply_batch("invalid", make_rebooking(instrument_type="BOND"))
    assert not apply_batch("late and older", make_booking())
    with crash_before_commit():
        apply_batch("newest", latest_booking)
    assert apply_batch("newest", latest_booking) == to_multiset([("SETTLED", 3)])
    assert apply_batch("newest", latest_booking) == to_multiset([("SETTLED", 3)])


def test_late_arriving_older_approval_does_not_override_revocation(spark, store):
    def apply_batch(batch_id, *records):
        limit_book.initialise_limit_book(store, limits(spark))
        limit_book.apply_updates(
            store, make_df(spark, records, LIMIT_UPDATES), batch_id
        )
        return to_multiset(
            limit_book.current_limits(store), "counterparty_id", "update_id"
        )

    revocation = update(1, is_revoked=True, approved_date=date(2026, 3, 1))
    assert apply_batch("first", revocation, update(2, "CP2")) == to_multiset(
        [("CP2", 2)]
    )
    assert apply_batch(
        "second", update(3, approved_date=date(2026, 2, 1))
    ) == to_multiset([("CP2", 2)])
    assert apply_batch("second", update(4, "CP4")) == to_multiset([("CP2", 2)])
    assert to_multiset(
        read_limits(spark, store.root), "counterparty_id"
    ) == to_multiset(["CP2"])


def test_exceptions_open_resolve_and_reopen_idempotently(spark, store):
    def record_run(month, amount):
        trades_df = clean(bookings(spark, make_booking(notional_amount=amount)))
        exception_register.record_run(
            store, trades_df, limits(spark), date(2026, month, 1)
        )
        (entry,) = store.read(exception_register.REGISTER).collect()
        return (
            entry.first_seen.month,
            entry.last_seen.month,
            entry.runs_failed,
            entry.state,
        )

    assert record_run(4, "-1") == (4, 4, 1, "OPEN")
    assert record_run(5, "1") == (4, 4, 1, "RESOLVED")
    with crash_before_commit():
        record_run(6, "-1")
    assert record_run(6, "-1") == record_run(6, "-1") == (4, 6, 2, "OPEN")
    with pytest.raises(StoreError, match="later run"):
        record_run(3, "-1")


def test_row_count_mismatch_aborts_publish(spark, store):
    bookings_df = bookings(
        spark,
        make_booking(),
        make_booking("TRD-2", counterparty_id=None, notional_amount="0"),
    )
    row_counts = quarantine.publish_with_quarantine(bookings_df, limits(spark), store)
    assert row_counts == {quarantine.PUBLISHED: 1, quarantine.QUARANTINED: 1}
    with pytest.raises(StoreError, match="3 trades were written, but 2 are clean"):
        quarantine.publish_with_quarantine(
            bookings_df, limits(spark, limit(), limit()), store
        )
    assert to_multiset(store.read(quarantine.PUBLISHED)) == to_multiset(
        clean(bookings(spark, make_booking()))
    )
    assert to_multiset(
        store.read(quarantine.QUARANTINED), "failed_rules"
    ) == to_multiset(["V1,V3,V6"])
