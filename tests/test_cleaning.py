"""Test booking cleaning invariants and the audit trail."""

import random

from pyspark.sql import functions as F

from tests.builders import to_multiset, make_booking, bookings, make_rebooking
from tests.odd_tables import generate_edge_case_records
from tradevet.operators.cleaning import (
    clean,
    filter_permitted_instruments,
    merge_bookings,
)
from tradevet.plans.validation import (
    CLEANING_LOG,
    REJECTED_BOOKINGS,
    clean_with_audit_trail,
)


def test_drops_trade_when_latest_booking_is_invalid(spark):
    bookings_df = bookings(
        spark,
        make_booking("TRD-1"),
        make_rebooking("TRD-1", instrument_type="BOND"),
        make_booking("TRD-2", instrument_type="BOND"),
        make_rebooking(" TRD-2\t", instrument_type="\xa0CASH_DEPOSIT"),
    )
    assert to_multiset(
        clean(bookings_df), "trade_id", "instrument_type"
    ) == to_multiset([("TRD-2", "CASH_DEPOSIT")])


def test_deduplication_ranks_invalid_timestamps_last_and_breaks_ties_by_content(spark):
    bookings_df = bookings(
        spark,
        make_booking(None, booking_timestamp="soon", notional_amount="1"),
        make_booking(None, notional_amount=None),
        make_booking(None, notional_amount="9"),
        make_booking("nan", notional_amount="10"),
    )
    assert to_multiset(
        clean(bookings_df), "trade_id", "notional_amount"
    ) == to_multiset([(None, "10")])


def test_cleaning_is_idempotent_and_invariant_to_order_duplicates_and_batching(spark):
    records = generate_edge_case_records(seed=2)["raw_transactions"]
    trades_df = clean(bookings(spark, *records))
    expected = to_multiset(trades_df)
    shuffled_records = random.Random(0).sample(records * 2, 2 * len(records))
    assert to_multiset(clean(bookings(spark, *shuffled_records))) == expected
    assert (
        to_multiset(
            clean(
                trades_df.select([F.col(c).cast("string") for c in trades_df.columns])
            )
        )
        == expected
    )
    first_batch_df = merge_bookings(bookings(spark, *records[::2]))
    merged_df = merge_bookings(bookings(spark, *records[1::2]), first_batch_df)
    assert (
        to_multiset(filter_permitted_instruments(merged_df).drop("bookings_seen"))
        == expected
    )


def test_audit_trail_preserves_raw_rejected_bookings(spark, store):
    bookings_df = bookings(
        spark,
        make_booking(" TRD-1", value_date="2026-02-30"),
        make_rebooking("TRD-1"),
        make_booking("TRD-2", instrument_type="nan"),
    )
    assert to_multiset(clean_with_audit_trail(bookings_df, store)) == to_multiset(
        clean(bookings_df)
    )
    assert to_multiset(
        store.read(CLEANING_LOG), "disposition", "changed_columns"
    ) == to_multiset(
        [
            ("SUPERSEDED", "trade_id,value_date"),
            ("KEPT", ""),
            ("INVALID_INSTRUMENT", "instrument_type"),
        ]
    )
    assert to_multiset(
        store.read(REJECTED_BOOKINGS), "trade_id", "value_date", "instrument_type"
    ) == to_multiset(
        [(" TRD-1", "2026-02-30", "FX_FORWARD"), ("TRD-2", "2026-03-04", "nan")]
    )


def test_cleaning_uses_single_shuffle(spark):
    plan = (
        clean(bookings(spark, make_booking()))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
