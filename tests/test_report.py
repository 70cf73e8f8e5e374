"""Tests for saving and reading the validation report."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    to_multiset,
    make_booking,
    bookings,
    limits,
    crash_before_commit,
    write_parquet,
)
from tradevet.errors import InvalidRuleError
from tradevet.plans.retention import list_obsolete_paths
from tradevet.rules import catalogue
from tradevet.rules.report import REPORT_FILE, SavedReport, save_report
from tradevet.rules.rule import Rule, summarise
from tradevet.schemas import BOOKINGS
from tradevet.sources.feeds import Feeds
from tradevet.sources.store import TableStore

RUN_TIME = datetime(2026, 7, 1, 6, 30)
COPIES = 120


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    report_dir = tmp_path_factory.mktemp("report")
    invalid_booking = make_booking(
        None, value_date="2026-03-01", trade_repository_ref=None
    )
    custom_rule = Rule(
        "X1", "DESK", "Nothing is sold", ["buy_sell"], fails=F.col("buy_sell") == "SELL"
    )
    rules = [catalogue.reported_to_repository(), custom_rule, catalogue.date_order()]
    feeds = Feeds(
        bookings(spark, make_booking(), *[invalid_booking] * COPIES), limits(spark)
    )
    save_report(rules, feeds, str(report_dir), RUN_TIME)
    return report_dir


def test_report_is_strict_json_with_all_categories(output):
    report = json.loads((output / REPORT_FILE).read_text(), parse_constant=pytest.fail)
    assert report["report_metadata"] == {
        "generated_at": "2026-07-01T06:30:00",
        "overall_status": "FAIL",
        "total_rules_run": 3,
        "rules_passed": 1,
        "rules_failed": 2,
        "failing_records": COPIES + 1,
    }
    assert "2 failed" in report["recommendation"]
    by_category = report["validation_results"]["by_category"]
    assert list(by_category) == [*catalogue.CATEGORIES, "DESK"]
    assert by_category["RECONCILIATION"] == []
    reporting_result, date_order_result = report["validation_results"]["failures_only"]
    assert [reporting_result] == by_category["REGULATORY"]
    assert (
        "regulatory_note" in reporting_result
        and "regulatory_note" not in date_order_result
    )
    dates = {
        "trade_date": "2026-03-02",
        "value_date": "2026-03-01",
        "maturity_date": "2026-09-04",
    }
    assert read_saved_records(output, date_order_result) == [
        {"trade_id": None, **dates}
    ]
    assert (
        len(read_saved_records(output, reporting_result))
        == reporting_result["failed"]
        == COPIES
    )


def read_saved_records(output_dir, rule_result):
    files = (output_dir / rule_result["failing_records"]["path"]).glob("part-*")
    lines = [line for file in files for line in file.read_text().splitlines()]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def test_feed_suite_scans_trades_at_most_four_times(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    records = [
        make_booking(),
        make_booking(value_date="2026-03-01"),
        make_booking("TRD-2", counterparty_id="CP9"),
    ]
    trades_df = spark.read.parquet(
        write_parquet(tmp_path / "trades.parquet", records, BOOKINGS)
    )
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    feeds = Feeds(trades_df.filter(count_row_udf()), limits(spark))
    report = save_report(
        catalogue.feed_suite(), feeds, str(tmp_path / "report"), RUN_TIME
    )
    assert 0 < rows_read.value <= 4 * len(records)
    assert to_multiset(report.summary()) == to_multiset(
        summarise(catalogue.feed_suite(), feeds)
    )


def test_all_failing_records_are_saved_with_their_types(spark, output):
    report = SavedReport(spark, str(output))
    assert to_multiset(report.records_saved()) == to_multiset(
        [("V13", COPIES), ("X1", 0), ("V4_V5", 1)]
    )
    assert report.failing_records("V4_V5").first().value_date == date(2026, 3, 1)
    assert to_multiset(report.drill_down(["V13", "V4_V5"]), "trade_date") == {
        "2026-03-02": COPIES + 1
    }
    with pytest.raises(InvalidRuleError, match="no rule V1"):
        report.failing_records("V1")


def test_only_committed_run_replaces_report(spark, tmp_path):
    def run_validation(amount):
        feeds = Feeds(bookings(spark, make_booking(notional_amount=amount)))
        return save_report(
            [catalogue.positive_notional()], feeds, str(tmp_path), RUN_TIME
        )

    assert not run_validation("-1").approved
    with crash_before_commit():
        run_validation("-2")
    assert (
        SavedReport(spark, str(tmp_path)).failing_records("V6").first().notional_amount
        == "-1"
    )
    latest_report = run_validation("1")
    assert latest_report.approved and latest_report.failing_records("V6").isEmpty()
    obsolete_paths = list_obsolete_paths(TableStore(spark, str(tmp_path)))
    assert (
        len(obsolete_paths) == 2
        and f"{tmp_path}/{latest_report.run_folder}" not in obsolete_paths
    )
