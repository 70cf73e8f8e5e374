"""Tests for validation rule boundary conditions and rule suites."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    to_multiset,
    make_booking,
    bookings,
    make_df,
    limit,
    limits,
    make_position,
)
from tradevet.errors import InvalidRuleError
from tradevet.rules import catalogue
from tradevet.rules.rule import Rule, summarise
from tradevet.schemas import POSITIONS
from tradevet.sources.feeds import Feeds

AS_OF = date(2026, 6, 30)

# Maps each rule ID to (passing, failing) field overrides applied to a valid booking.
BOUNDARIES = {
    "V1": (
        [{"counterparty_id": ""}, {"trade_date": "never"}, {"value_date": None}],
        [{"counterparty_id": None}, {"trade_date": None, "notional_amount": None}],
    ),
    "V2": (
        [{"instrument_type": "\tCASH_DEPOSIT\xa0"}],
        [
            {"instrument_type": instrument}
            for instrument in ("FX_SPOT", "fx_forward", "", None)
        ],
    ),
    "V3": (
        [],
        [
            {"counterparty_id": counterparty_id}
            for counterparty_id in ("CP2", " CP1", "cp1", None)
        ],
    ),
    "V4_V5": (
        [
            {"value_date": "2026-03-02"},
            {"value_date": "2026-02-30"},
            {"maturity_date": "2026-03-04", "instrument_type": "CASH_DEPOSIT"},
        ],
        [{"value_date": "2026-03-01"}, {"maturity_date": "2026-03-04"}],
    ),
    "V6": (
        [{"notional_amount": amount} for amount in ("0.004", "abc", None)],
        [{"notional_amount": amount} for amount in ("0", " -0.0 ", "-5e30")],
    ),
    "V11": (
        [{"notional_amount": "1e8"}],
        [{"notional_amount": "100000000.01", "status": None}],
    ),
    "V12": (
        [
            {"status": "PENDING", "trade_date": day}
            for day in ("2026-05-31", "2027-01-01", None)
        ],
        [{"status": "PENDING", "trade_date": "2026-05-30"}],
    ),
    "V13": (
        [
            {"trade_repository_ref": ""},
            {"trade_repository_ref": None, "status": "SETTLED"},
        ],
        [{"trade_repository_ref": None, "instrument_type": "CASH_DEPOSIT"}],
    ),
    "V14": (
        [
            {"notional_amount": "5e7", "clearing_eligible": "FALSE"},
            {"notional_amount": "6e7", "clearing_eligible": " true "},
        ],
        [
            {"notional_amount": "6e7", "clearing_eligible": flag}
            for flag in ("FALSE", "Y", None)
        ],
    ),
}


def counts(rules, feeds):
    return {
        row.rule_id: (row.passed, row.failed)
        for row in summarise(rules, feeds).collect()
    }


@pytest.mark.parametrize("rule_id", BOUNDARIES)
def test_row_rule_boundary_conditions(spark, rule_id):
    passing_cases, failing_cases = BOUNDARIES[rule_id]
    valid_records = [
        make_booking(f"pass-{n}", **overrides)
        for n, overrides in enumerate([{}, *passing_cases])
    ]
    invalid_records = [
        make_booking(f"fail-{n}", **overrides)
        for n, overrides in enumerate(failing_cases)
    ]
    (rule,) = [rule for rule in catalogue.full_suite(AS_OF) if rule.rule_id == rule_id]
    failures_df = rule.failing_records(
        Feeds(bookings(spark, *valid_records, *invalid_records), limits(spark))
    )
    assert to_multiset(failures_df, "trade_id") == to_multiset(
        [record["trade_id"] for record in invalid_records]
    )


def test_valid_feeds_pass_all_rules(spark):
    positions_df = make_df(spark, [make_position(amount=200, trades=2)], POSITIONS)
    feeds = Feeds(
        bookings(spark, make_booking("TRD-1"), make_booking("TRD-2")),
        limits(spark),
        positions_df,
    )
    assert to_multiset(summarise(catalogue.full_suite(AS_OF), feeds), "status") == {
        "PASS": 14
    }


def test_credit_limit_rule_accepts_minimal_schema_with_double_amounts(spark):
    amounts = [("CP1", 3e8), ("CP1", 2.5e8), ("CP2", 4e8), ("CP9", 9e9), (None, 9e9)]
    trades_df = make_df(
        spark, amounts, "counterparty_id STRING, notional_amount DOUBLE"
    )
    limits_df = limits(spark, limit("CP1", 500_000_000), limit("CP2", 400_000_000))
    feeds = Feeds(
        trades_df.withColumn("status", F.lit("ACTIVE")),
        limits_df.withColumn(
            "credit_limit_eur", F.col("credit_limit_eur").cast("double")
        ),
    )
    rule = catalogue.within_credit_limit()
    assert to_multiset(rule.failing_records(feeds)) == to_multiset(
        [("CP1", "Bank CP1", 5.5e8, 5e8, 5e7)]
    )
    assert counts([rule], feeds) == {"V10": (2, 1)}


def test_counts_duplicates_per_booking_and_date_failures_per_trade(spark):
    invalid_records = [
        make_booking(trade_id, value_date="2026-01-01")
        for trade_id in (None, None, "A", "A", "a")
    ]
    rules = [catalogue.date_order(), catalogue.unique_trade_ids()]
    assert counts(rules, Feeds(bookings(spark, *invalid_records))) == {
        "V4_V5": (2, 3),
        "V15": (1, 4),
    }


def test_reconciliation_uses_latest_snapshot_with_one_basis_point_tolerance(spark):
    trades_df = bookings(
        spark,
        make_booking("TRD-1", notional_amount="10001.00"),
        make_booking("TRD-2", notional_amount="10001.01", counterparty_id="CP2"),
        make_booking("TRD-3", counterparty_id=None),
    )
    latest_snapshot = [
        make_position("CP1", 10000),
        make_position("CP2", 10000),
        make_position(None, 100, trades=2),
    ]
    positions_df = make_df(
        spark,
        [*latest_snapshot, make_position("CP3", report_date=date(2026, 5, 31))],
        POSITIONS,
    )
    rules = [
        rule
        for rule in catalogue.full_suite(AS_OF)
        if rule.category == "RECONCILIATION"
    ]
    expected = {"V7": (2, 1), "V8": (2, 1), "V9": (1, 0)}
    assert counts(rules, Feeds(trades_df, positions=positions_df)) == expected


def test_invalid_suites_fail_fast(spark):
    feeds = Feeds(bookings(spark, make_booking()))
    custom_rule = Rule(
        "X1",
        "DESK",
        "Has a trader",
        requires=["trader"],
        fails=F.col("trader").isNull(),
    )
    suites_by_error = {
        "X1 needs the columns trader": [custom_rule],
        "needs the limits feed": [catalogue.known_counterparty()],
        "must be unique: V6": [catalogue.positive_notional()] * 2,
        "at least one rule": [],
    }
    for message, rules in suites_by_error.items():
        with pytest.raises(InvalidRuleError, match=message):
            summarise(rules, feeds)
