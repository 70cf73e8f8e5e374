"""Test that injected reconciliation breaks are traced to the records that caused them."""

from collections import defaultdict

import pytest

from tests.builders import (
    to_multiset,
    make_booking,
    bookings,
    make_df,
    make_position,
    make_rebooking,
)
from tests.odd_tables import generate_edge_case_records, write_tables
from tradevet.operators.break_causes import explain_breaks
from tradevet.queries.reconciliation import break_causes, reconciliation_by_currency
from tradevet.schemas import FX_RATES, POSITIONS

# Synthetic counterparty -> (injected booking error, expected cause). Each holds one trade of 100.
FAULTS = {
    "ALPHA": ({"instrument_type": "BOND"}, "REJECTED_INSTRUMENT"),
    "BRAVO": ({"counterparty_id": "BRAV0"}, "MISKEYED_COUNTERPARTY_ID"),
    "CHARLIE": ({"notional_currency": "eur"}, "MISKEYED_NOTIONAL_CURRENCY"),
    "DELTA": ({"status": "Active"}, "MISKEYED_STATUS"),
    "ECHO": ({"notional_amount": "-100"}, "MISKEYED_NOTIONAL_AMOUNT"),
    "FOXTROT": ({"notional_amount": "100,00"}, "MISKEYED_NOTIONAL_AMOUNT"),
    "GOLF": ({"notional_amount": "100000"}, "SLIPPED_DECIMAL_POINT"),
    "HOTEL": ({"status": None}, "MISSING_STATUS"),
}


def test_detects_each_injected_fault(spark):
    records = [
        make_booking(counterparty, **{"counterparty_id": counterparty, **overrides})
        for counterparty, (overrides, _) in FAULTS.items()
    ]
    other_counterparties = ("INDIA", "JULIETT", "KILO", "LIMA", "SOUND")
    records += [
        make_booking(counterparty, counterparty_id=counterparty)
        for counterparty in other_counterparties
    ]
    records += [
        make_rebooking("INDIA", counterparty_id="INDIA", notional_amount="130"),
        make_booking("extra", counterparty_id="JULIETT", notional_amount="37"),
        make_booking("stray", counterparty_id=None, notional_amount="61"),
    ]
    positions = [
        make_position(counterparty)
        for counterparty in (*FAULTS, *other_counterparties, "KILO")
    ]
    positions += [make_position("LIMA", 3, 0), make_position("MIKE", 61)]
    causes_df = explain_breaks(
        bookings(spark, *records),
        make_df(spark, positions, POSITIONS),
        make_df(spark, [], FX_RATES),
    )
    assert to_multiset(
        causes_df, "counterparty_id", "cause", "trade_id"
    ) == to_multiset(
        [
            *[
                (counterparty, cause, counterparty)
                for counterparty, (_, cause) in FAULTS.items()
            ],
            ("BRAV0", "MISKEYED_COUNTERPARTY_ID", "BRAVO"),
            ("CHARLIE", "MISKEYED_NOTIONAL_CURRENCY", "CHARLIE"),
            ("INDIA", "SUPERSEDED_BOOKING", "INDIA"),
            ("JULIETT", "NOT_IN_POSITION", "extra"),
            ("KILO", "REPEATED_POSITION", None),
            ("LIMA", "UNEXPLAINED_AMOUNT", None),
            ("MIKE", "MISPLACED_TRADE", "stray"),
            (None, "MISSING_COUNTERPARTY_OR_CURRENCY", "stray"),
        ]
    )


def test_detects_misplaced_trade_despite_unrelated_trade_with_same_amount(spark):
    records = [
        make_booking("stray", counterparty_id=None, notional_amount="61"),
        make_booking(
            "unrelated",
            counterparty_id="ZULU",
            notional_currency="XXX",
            notional_amount="61",
        ),
        *[
            make_booking(trade_id, counterparty_id=None, notional_amount="77")
            for trade_id in ("one", "other")
        ],
    ]
    positions_df = make_df(
        spark, [make_position("MIKE", 61), make_position("OSCAR", 77)], POSITIONS
    )
    causes_df = explain_breaks(
        bookings(spark, *records), positions_df, make_df(spark, [], FX_RATES)
    )
    no_trades_df = causes_df.filter("outcome = 'NO_TRADES'")
    assert to_multiset(
        no_trades_df, "counterparty_id", "cause", "trade_id"
    ) == to_multiset(
        [("MIKE", "MISPLACED_TRADE", "stray"), ("OSCAR", "UNEXPLAINED", None)]
    )


def test_every_break_is_reported_and_effects_sum_to_difference(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_records(seed=3))
    causes_by_key = defaultdict(list)
    for row in break_causes(spark, data_dir).collect():
        causes_by_key[row.counterparty_id, row.currency].append(row)
    breaks = (
        reconciliation_by_currency(spark, data_dir)
        .filter("outcome <> 'MATCHED'")
        .collect()
    )
    assert set(causes_by_key) == {(row.counterparty_id, row.currency) for row in breaks}

    for break_row in breaks:
        rows = causes_by_key[break_row.counterparty_id, break_row.currency]
        confirmed_causes = [row for row in rows if row.basis != "MATCHES_GAP"]
        candidate_causes = [row for row in rows if row.basis == "MATCHES_GAP"]
        for explanations in [
            [[candidate], [candidate, *confirmed_causes]]
            for candidate in candidate_causes
        ] or [[confirmed_causes]]:
            assert any(
                is_fully_explained(break_row, explanation)
                for explanation in explanations
            )


def is_fully_explained(break_row, explanation):
    difference_eur = break_row.position_eur - break_row.trade_eur
    tolerance = (
        max(abs(break_row.position_eur), *(abs(row.effect_eur) for row in explanation))
        / 9999
    )
    adjusted_count = break_row.trade_count + sum(
        row.effect_count for row in explanation
    )
    explained_eur = sum(row.effect_eur for row in explanation)
    return (
        adjusted_count == break_row.position_count
        and explained_eur == pytest.approx(difference_eur, abs=tolerance)
    )
