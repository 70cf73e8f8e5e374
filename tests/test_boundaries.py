"""Test report boundary conditions on small synthetic datasets with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    to_multiset,
    make_booking,
    make_delivered_file,
    limit,
    make_position,
    make_rebooking,
    update,
)
from tests.odd_tables import write_tables
from tradevet.queries.index import REPORTS


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes the input tables and returns a function to run reports by name."""

    def setup_tables(*bookings, limits=(limit(),), **extra_tables):
        tables = {
            "raw_transactions": bookings,
            "counterparty_limits": limits,
            **extra_tables,
        }
        data_dir = write_tables(tmp_path, tables)
        return lambda report_name, *columns: to_multiset(
            REPORTS[report_name](spark, data_dir), *columns
        )

    return setup_tables


def make_usd_rate(day, rate):
    return {
        "currency": "USD",
        "rate_date": date(2026, 3, day),
        "eur_rate": Decimal(rate),
    }


def test_date_report_compares_strings_and_lists_every_violation_unlike_rule(given):
    invalid_booking = make_booking(
        "both", value_date="2026-03-01", maturity_date="2026-03-01"
    )
    run_report = given(
        invalid_booking,
        invalid_booking,
        make_booking("unreadable", trade_date="not a date"),
        make_booking("same day", value_date="2026-03-02"),
        make_booking(
            "overnight", instrument_type="CASH_DEPOSIT", maturity_date="2026-03-04"
        ),
    )
    assert run_report("impossible_date_sequences", "trade_id", "failure_type") == {
        ("both", "VALUE_DATE_BEFORE_TRADE_DATE"): 2,
        ("both", "MATURITY_DATE_BEFORE_VALUE_DATE"): 2,
        ("unreadable", "VALUE_DATE_BEFORE_TRADE_DATE"): 1,
    }
    assert run_report("dates_out_of_order", "trade_id") == {"both": 1}


def test_empty_repository_reference_is_listed_but_passes_rule(given):
    run_report = given(
        make_booking("null", trade_repository_ref=None),
        make_booking("empty", trade_repository_ref=""),
        make_booking("blank", trade_repository_ref=" "),
        make_booking("settled", trade_repository_ref=None, status="SETTLED"),
    )
    assert run_report("missing_repository_references", "trade_id") == to_multiset(
        ["null", "empty"]
    )
    assert run_report("unreported_trades", "trade_id") == to_multiset(["null"])


def test_duplicate_id_is_listed_once_but_fails_rule_for_every_booking(given):
    run_report = given(
        *[make_booking("A")] * 3,
        make_booking("A "),
        *[make_booking(None, counterparty_id="")] * 2,
    )
    assert run_report("duplicate_ids") == to_multiset([("A", 3), (None, 2)])
    assert run_report("duplicated_bookings", "trade_id") == {"A": 3, None: 2}
    assert run_report("null_mandatory_fields") == {(None, "NULL_MANDATORY_FIELD"): 2}


def test_negative_notionals_include_zero_and_overflowing_amounts(given):
    amounts = ["0", "-0.004", "0.004", "-1e30", "abc", None]
    run_report = given(
        *[make_booking(str(amount), notional_amount=amount) for amount in amounts]
    )
    actual = run_report("negative_notionals", "trade_id", "notional_amount")
    assert actual == to_multiset([("0", 0), ("-0.004", 0), ("-1e30", None)])


def test_breach_with_unparseable_amount_fails_rule_but_is_not_listed(given):
    credit_limits = {
        "AT": 100,
        "JUST": "99.99",
        "FAR": 40,
        "TIED": 40,
        "UNREAD": -1,
        "NONE": None,
    }
    run_report = given(
        *[
            make_booking(counterparty_id, counterparty_id=counterparty_id)
            for counterparty_id in ("AT", "JUST", "FAR", "TIED", "NONE")
        ],
        make_booking(counterparty_id="UNREAD", notional_amount="abc"),
        limits=[
            limit(counterparty_id, amount)
            for counterparty_id, amount in credit_limits.items()
        ],
    )
    ranked_breaches = run_report(
        "ranked_limit_breaches", "breach_rank", "counterparty_id", "breach_amount_eur"
    )
    assert ranked_breaches == to_multiset(
        [(1, "FAR", 60), (2, "TIED", 60), (3, "JUST", Decimal("0.01"))]
    )
    assert run_report("exceeded_limits", "counterparty_id") == to_multiset(
        ["FAR", "TIED", "JUST", "UNREAD"]
    )


def test_fx_conversion_uses_latest_valid_rate_and_rounds_half_away_from_zero(given):
    run_report = given(
        make_booking("half", notional_currency="USD", notional_amount="-0.01"),
        make_booking("early", notional_currency="USD", trade_date="2026-03-01"),
        make_booking("euro"),
        make_booking("lower case", notional_currency="usd"),
        fx_rates=[
            make_usd_rate(2, "0.4"),
            make_usd_rate(2, "0.5"),
            make_usd_rate(3, 2),
            make_usd_rate(4, 0),
        ],
    )
    common_rows = [("euro", 100), ("lower case", None)]
    assert run_report(
        "values_at_current_rates", "trade_id", "amount_eur"
    ) == to_multiset([("half", Decimal("-0.02")), ("early", 200), *common_rows])
    assert run_report(
        "values_at_trade_date_rates", "trade_id", "amount_eur"
    ) == to_multiset([("half", Decimal("-0.01")), ("early", None), *common_rows])


def test_utilisation_nets_sell_trades_and_requires_positive_limit(given):
    run_report = given(
        make_booking("A", notional_amount="150"),
        make_booking("B", notional_amount="50", buy_sell="SELL"),
        make_booking("C", buy_sell="buy"),
        make_booking("D", counterparty_id="CP2"),
        limits=[limit("CP1", 100), limit("CP2", 0), limit("CP3", None)],
    )
    assert run_report("limit_utilisation") == to_multiset(
        [
            ("CP1", 100, 100, 1, 1.0, False),
            ("CP2", 0, 100, 0, None, True),
            ("CP3", None, 0, 0, None, False),
        ]
    )


def test_whitespace_and_wrong_case_fail_conformance_checks(given):
    run_report = given(
        make_booking(),
        make_booking(status="active", buy_sell=None, notional_amount="0"),
        make_booking("TRD-1 ", trade_date=" 2026-03-02", counterparty_id="CP9"),
        limits=[limit(), limit("cp2", 0, country=None)],
        position_summary=[
            make_position(),
            make_position(trades=-1),
            make_position("CP9", 1, 0, currency="eur"),
        ],
    )
    assert {row for row in run_report("booking_conformance") if row[-1]} == {
        ("trade_id", "FORMAT", 3, 1),
        ("trade_id", "UNIQUE", 3, 2),
        ("trade_date", "FORMAT", 3, 1),
        ("status", "DOMAIN", 3, 1),
        ("notional_amount", "RANGE", 3, 1),
        ("counterparty_id", "REFERENCE", 3, 1),
    }
    assert {row for row in run_report("limit_and_position_conformance") if row[-1]} == {
        ("counterparty_limits", "counterparty_id", "FORMAT", 1),
        ("counterparty_limits", "country", "NOT_NULL", 1),
        ("counterparty_limits", "credit_limit_eur", "RANGE", 1),
        ("position_summary", "counterparty_id", "UNIQUE", 2),
        ("position_summary", "counterparty_id", "REFERENCE", 1),
        ("position_summary", "currency", "FORMAT", 1),
        ("position_summary", "active_trade_count", "RANGE", 1),
    }


def test_limit_is_valid_from_approval_until_day_before_next_update(given):
    jan_1 = date(2026, 1, 1)
    mar_2 = date(2026, 3, 2)
    may_1 = date(2026, 5, 1)
    run_report = given(
        make_booking("at limit", trade_date="2026-03-01", notional_amount="60"),
        make_booking("revoked", trade_date="2026-03-02"),
        make_booking("above", trade_date="2026-05-01", notional_amount="70.01"),
        make_booking("undated", trade_date=None),
        limit_updates=[
            update(2, amount=60),
            update(1, amount=50),
            update(3, approved_date=mar_2, is_revoked=True),
            update(4, amount=70, approved_date=may_1),
        ],
    )
    versions = run_report("limit_history", "valid_from", "valid_to", "credit_limit_eur")
    assert versions == to_multiset([(jan_1, mar_2, 60), (may_1, None, 70)])
    assert dict(run_report("cover_at_trade_date", "trade_id", "outcome").keys()) == {
        "at limit": "COVERED",
        "revoked": "NO_LIMIT",
        "above": "ABOVE_LIMIT",
        "undated": "UNCHECKABLE",
    }


def test_limit_review_is_due_after_365_days_or_downgrade(given):
    run_report = given(
        make_booking(counterparty_id="DOWN"),
        limits=[
            limit("YEAR", approved_date=date(2025, 6, 30)),
            limit("OLDER", approved_date=date(2025, 6, 29)),
            limit("DOWN"),
            limit("UP"),
        ],
        limit_updates=[
            update(1, "DOWN", credit_rating="A-", approved_date=date(2026, 6, 30)),
            update(2, "UP", credit_rating="A+", approved_date=date(2026, 6, 30)),
            update(3, "UP", credit_rating="B", approved_date=date(2026, 7, 1)),
        ],
    )
    assert run_report("limit_reviews_due") == to_multiset(
        [
            ("OLDER", 366, "A", None, True, False, 0),
            ("DOWN", 0, "A-", "A", False, True, 100),
        ]
    )


def test_breach_spans_value_date_to_day_before_maturity(given):
    run_report = given(
        make_booking("base", value_date="2026-03-04", maturity_date="2027-01-01"),
        make_booking("first", value_date="2026-04-01", maturity_date="2026-04-10"),
        make_booking(
            "next",
            value_date="2026-04-10",
            maturity_date="2026-04-12",
            notional_amount="5",
        ),
        make_booking(
            "last", value_date="2026-06-30", notional_amount="1", status="SETTLED"
        ),
        limits=[limit(amount=100)],
    )
    assert run_report("breach_episodes") == to_multiset(
        [
            ("CP1", date(2026, 4, 1), date(2026, 4, 11), 200, False),
            ("CP1", date(2026, 6, 30), date(2026, 6, 30), 101, True),
        ]
    )


def test_maturity_band_upper_bounds_are_inclusive(given):
    day_offsets = [-1, 0, 30, 31, 90, 91, 365, 366]
    maturities = [
        str(date(2026, 6, 30) + timedelta(offset)) for offset in day_offsets
    ] + [None]
    run_report = given(
        *[
            make_booking(str(maturity), maturity_date=maturity)
            for maturity in maturities
        ]
    )
    assert dict(run_report("maturity_ladder", "band", "gross_eur").keys()) == {
        "OVERDUE": 100,
        "D0_30": 200,
        "D31_90": 200,
        "D91_365": 200,
        "OVER_365": 100,
        "UNKNOWN": 100,
    }


def test_snapshot_includes_bookings_through_end_of_report_date(given):
    march_end = date(2026, 3, 31)
    april_end = date(2026, 4, 30)
    run_report = given(
        make_booking(
            booking_timestamp="2026-03-31T23:59:59.999999", notional_amount="100.01"
        ),
        make_booking(booking_timestamp="2026-04-01T00:00:00", notional_amount="100.02"),
        make_booking("untimed", booking_timestamp=None),
        position_summary=[
            make_position(report_date=march_end),
            make_position(trades=2, report_date=april_end),
        ],
    )
    columns = ("report_date", "trade_exposure", "exposure_break", "count_break")
    assert run_report("reconciliation_by_report_date", *columns) == to_multiset(
        [
            (march_end, Decimal("100.01"), False, False),
            (april_end, Decimal("100.02"), True, True),
        ]
    )


def test_delivery_is_late_when_delay_exceeds_one_day_by_a_full_second(given):
    booked_at = datetime(2026, 3, 2, 10)
    run_report = given(
        make_booking("early", received_at=booked_at - timedelta(seconds=0.5)),
        make_booking("in time", received_at=booked_at + timedelta(seconds=86_400.9)),
        make_booking("overtaken", received_at=booked_at + timedelta(seconds=86_401)),
        make_booking("overtaken", booking_timestamp="2026-03-02T10:59:00"),
        make_booking("untimed", booking_timestamp="soon"),
    )
    assert run_report("delivery_delays") == to_multiset(
        [("DESK", 5, 1, 1, 1, 60, 86_401)]
    )


def test_spike_alert_requires_failure_rate_above_twice_28_day_baseline(given):
    def make_daily_bookings(day_offset, valid_count, invalid_count):
        received_at = datetime(2026, 1, 1) + timedelta(day_offset)
        invalid_booking = make_booking(notional_amount="-1", received_at=received_at)
        return [make_booking(received_at=received_at)] * valid_count + [
            invalid_booking
        ] * invalid_count

    run_report = given(
        *make_daily_bookings(0, 3, 1),
        *make_daily_bookings(28, 5, 5),
        *make_daily_bookings(57, 3, 1),
        *make_daily_bookings(58, 4, 5),
        *make_daily_bookings(86, 0, 4),
    )
    assert run_report(
        "quality_spikes", "bookings", "baseline_bookings", "is_alert"
    ) == to_multiset(
        [(4, 0, False), (10, 4, False), (4, 0, False), (9, 4, True), (4, 9, False)]
    )


def test_amendments_compare_trimmed_strings(given):
    run_report = given(
        make_booking(),
        make_booking(status=" ACTIVE "),
        make_rebooking(),
        make_booking(
            booking_timestamp="2026-03-05T10:00:00",
            notional_amount="100.0",
            value_date="?",
        ),
    )
    assert run_report(
        "amendments", "booking_no", "column_name", "old_value", "new_value"
    ) == to_multiset(
        [
            (3, "notional_amount", "100.00", "100.0"),
            (3, "value_date", "2026-03-04", None),
        ]
    )


def test_cube_includes_all_subtotals_and_counts_distinct_counterparties(given):
    run_report = given(
        make_booking("A"),
        make_booking("B", notional_currency="USD", notional_amount="abc"),
        make_booking("C", trade_date=None, counterparty_id="CP9"),
    )
    cube = {row[:3]: row[3:] for row in run_report("dashboard_cube")}
    assert len(cube) == 16
    assert cube["ALL", "ALL", "ALL"] == (3, 200, 1, 1)
    assert cube["2026-03", "FX", "ALL"] == (2, 100, 1, 0)
    assert cube["UNKNOWN", "ALL", "Europe"] == (1, 100, 0, 1)
    assert cube["ALL", "FX", "North America"] == (1, 0, 1, 0)


def test_exposure_rolls_up_and_reference_reuse_counts_distinct_trades(given):
    run_report = given(
        make_booking("A"),
        make_rebooking("A", notional_amount="300"),
        make_booking("B", counterparty_id="CP2", trade_repository_ref=" TR-1"),
        make_booking("C", status="SETTLED", trade_repository_ref="tr-1"),
        limits=[limit(), limit("CP2", 99, credit_rating="B")],
    )
    assert run_report("exposure_by_country_and_rating") == to_multiset(
        [
            (0, "Norland", "A", 1, 0, 300, 1.0),
            (0, "Norland", "B", 1, 1, 100, 1.0),
            (1, "Norland", None, 2, 1, 400, 0.75),
            (2, None, None, 2, 1, 400, 0.75),
        ]
    )
    assert run_report("reused_repository_references") == to_multiset(
        [("TR-1", 2, 2, 2, "A")]
    )


def test_staged_lists_deduplicate_redelivered_limits_but_not_trades(given):
    trades_csv = "trade_id,counterparty_id,status,notional_amount\nA,CP1,ACTIVE,60\nB,CP1,ACTIVE,1,000"
    limits_csv = (
        "counterparty_id,credit_limit_eur\nCP1,100\nCP1,100.00\nCP1,119.99\nCP1,120\n"
    )
    files = [make_delivered_file(1, trades_csv), make_delivered_file(2, trades_csv)]
    run_report = given(
        feed_files=files
        + [
            make_delivered_file(file_number, limits_csv, "limits")
            for file_number in (3, 4)
        ]
    )
    columns = ("list_name", "trade_id", "occurrence_count", "breach_amount_eur")
    assert run_report("staged_lists", *columns) == {
        ("sql_null_mandatory", "A", None, None): 2,
        ("sql_missing_emir", "A", None, None): 2,
        ("sql_duplicate_ids", "A", 2, None): 1,
        ("sql_limit_breaches", None, None, 20): 1,
        ("sql_limit_breaches", None, None, Decimal("0.01")): 1,
    }


def test_trade_lineage_points_to_first_matching_source_record(given):
    header = "trade_id,instrument_type,booking_timestamp\n"
    old_row = "A,FX_FORWARD,2026-03-01 10:00:00\n"
    new_row = "A,FX_FORWARD,2026-03-02 10:00:00\n"
    files = [
        make_delivered_file(1, header + new_row, received_at=datetime(2026, 3, 9)),
        make_delivered_file(
            2,
            f'{header}{old_row}\nX,,,\n"B\n",BOND,\n {new_row}{new_row},CASH_DEPOSIT,',
        ),
    ]
    columns = ("trade_id", "file_name", "record_no", "records_seen", "files_seen")
    assert given(feed_files=files)("trade_origins", *columns) == to_multiset(
        [("A", "trades_2.csv", 4, 4, 2), (None, "trades_2.csv", 6, 1, 1)]
    )


def test_baseline_comparison_detects_new_and_resolved_failures_when_counts_match(given):
    june_timestamps = {
        "received_at": datetime(2026, 6, 1),
        "booking_timestamp": "2026-06-01T00:00:00",
    }
    run_report = given(
        make_booking("mended", notional_amount="-100"),
        make_booking("mended", **june_timestamps),
        make_booking(None),
        make_booking(None, notional_amount="-100", **june_timestamps),
        make_booking(
            "waiting",
            status="PENDING",
            trade_date="2026-05-01",
            value_date="2026-05-04",
        ),
        position_summary=[
            make_position(amount=0, trades=2, report_date=date(2026, 5, 31)),
            make_position(),
        ],
    )
    changes_by_rule = {row[0]: row[1:] for row in run_report("changes_since_baseline")}
    assert len(changes_by_rule) == 14
    assert changes_by_rule["V1"] == (2, 1, 2, 1, 0, 0, True)
    assert changes_by_rule["V6"] == (2, 1, 2, 1, 1, 1, True)
    assert (
        changes_by_rule["V8"]
        == changes_by_rule["V9"]
        == changes_by_rule["V12"]
        == (1, 0, 0, 1, 1, 0, False)
    )


def test_published_tables_contain_only_latest_load_and_no_internal_columns(given):
    jun_1 = datetime(2026, 6, 1)
    run_report = given(
        make_booking("A"),
        make_booking("B", received_at=jun_1, status=None),
        feed_files=[
            make_delivered_file(1, "trade_id\nA"),
            make_delivered_file(2, "status\nx\ny", received_at=jun_1),
        ],
    )
    column_stats = {row[:2]: row[2:] for row in run_report("published_columns")}
    assert len(column_stats) == 16 + 6 + 5 + 7 + 5 + 9 + 4 + 14
    assert column_stats["transactions", "trade_id"] == (1, "string", 3, 2)
    assert column_stats["position_summary", "report_date"] == (5, "string", 0, 0)
    assert column_stats["FACT_TRANSACTIONS", "status"] == (11, "string", 2, 1)
    assert column_stats["DIM_INSTRUMENT", "instrument_key"] == (1, "bigint", 4, 0)
