"""End-to-end CLI tests, from CSV input to published results, using synthetic feeds."""

import csv
import json
import shlex
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_booking,
    limit,
    make_position,
    make_rebooking,
    update,
    write_parquet,
)
from tradevet import cli, schemas
from tradevet.plans.warehouse import read_exports
from tradevet.queries.index import REPORTS
from tradevet.sources.store import TableStore

TRADES = "--trades ~/in/trades"
LIMITS = "--limits ~/in/limits"
BOOKINGS = "--bookings ~/bookings"
UPDATES = "--updates ~/updates"

# Maps each command line to one of its output tables and that table's expected row count.
JOBS = {
    "archive --files ~/in": ("manifest", 3),
    "trace --files ~/in": ("traced_trades", 2),
    f"publish --files ~/in {TRADES} {LIMITS}": ("transactions", 3),
    f"quarantine {TRADES} {LIMITS} --single-line": ("quarantined_trades", 1),
    f"merge-trades {TRADES} --delivery a": ("trade_book", 2),
    f"merge-limits {LIMITS} {UPDATES} --delivery a": ("counterparty_limits", 1),
    f"track-volumes {BOOKINGS} --delivery a": ("monthly_sketches", 2),
    f"score-errors {TRADES} --spot-checks ~/checks --test-from 2026-01-01": (
        "error_scores",
        2,
    ),
    f"suggest-instruments {TRADES} --test-from 2026-01-01": (
        "instrument_predictions",
        2,
    ),
    f"stream-checks {BOOKINGS} {LIMITS}": ("exceptions", 2),
    f"stream-quality {BOOKINGS} {LIMITS}": ("late_bookings", 1),
    f"stream-trades {BOOKINGS}": ("trade_book", 2),
    f"stream-exposure {BOOKINGS} {LIMITS}": ("exposures", 1),
    f"stream-alerts {BOOKINGS} {UPDATES} {LIMITS} --max-lag-minutes 5 --final": (
        "limit_alerts",
        1,
    ),
    f"stream-bursts {BOOKINGS} --max-files 1": ("closed_bursts", 1),
    f"stream-deadlines {BOOKINGS}": ("deadline_alerts", 1),
}


def write_feed(path, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = [name for name in records[0] if name != "received_at"]
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(records)


@pytest.fixture
def run(spark, tmp_path, capsys):
    unreported = make_booking("TRD-2", trade_repository_ref="N/A")
    write_feed(
        tmp_path / "in/trades/a.csv", make_booking(), make_rebooking(), unreported
    )
    write_feed(tmp_path / "in/limits/a.csv", limit())
    write_feed(tmp_path / "in/positions/a.csv", make_position(amount=200, trades=2))

    def run_command(line, expected_exit_code=0):
        assert (
            cli.main(shlex.split(line.replace("~", str(tmp_path))), spark)
            == expected_exit_code
        )
        return "".join(capsys.readouterr())

    return run_command


def test_exit_code_reflects_validation_result(run, tmp_path):
    check_command = "check --trades ~/in/trades/a.csv --limits ~/in/limits"
    assert "2 failed rule(s)" in run(check_command, cli.EXIT_REJECTED)
    write_feed(tmp_path / "in/trades/a.csv", make_booking())
    assert "PASS: " in run(check_command)
    write_feed(tmp_path / "in/limits/b.csv", limit())
    assert "'CP1' on 2 row(s)" in run(check_command, cli.EXIT_CANNOT_RUN)


def test_validate_drill_down_and_compare_reports_on_staged_files(run, tmp_path):
    run("stage --files ~/in --output ~/staging")
    feed_args = "--trades ~/staging --limits ~/staging --positions ~/staging"
    run(
        f"validate-all {feed_args} --output ~/report --as-of 2026-06-30 --large-trade 99",
        cli.EXIT_REJECTED,
    )
    report = json.loads((tmp_path / "report/validation_report.json").read_text())
    failure_counts = {
        r["rule_id"]: r["failed"] for r in report["validation_results"]["failures_only"]
    }
    assert failure_counts == {"V11": 2, "V13": 1}
    assert report["cleaning"]["dispositions"] == {"KEPT": 2, "SUPERSEDED": 1}
    assert "TRD-2" in run("drill-down --output ~/report --rules V13")
    run(
        "validate --trades ~/staging --limits ~/staging --output ~/baseline",
        cli.EXIT_REJECTED,
    )
    run("compare-reports --baseline ~/baseline --output ~/report --save-to ~/changes")
    changes = {
        row["rule_id"]: row for row in pq.read_table(tmp_path / "changes").to_pylist()
    }
    assert (changes["V15"]["no_longer_failing"], changes["V11"]["baseline_failed"]) == (
        1,
        None,
    )


def test_exception_lists_reflect_latest_staged_files(run, tmp_path):
    def stage_and_count_exceptions():
        run("stage --files ~/in --output ~/staging")
        paths = json.loads(run("exception-lists --staging ~/staging --output ~/lists"))
        return [pq.read_table(path).num_rows for path in paths.values()]

    assert stage_and_count_exceptions() == [0, 0, 0, 0, 1, 1]
    write_feed(tmp_path / "in/trades/a.csv", make_booking(notional_amount="1001"))
    assert stage_and_count_exceptions() == [0, 0, 0, 1, 0, 0]
    assert len(run("retired --output ~/lists").split()) == 6


def test_duplicate_csv_file_is_loaded_once(run, tmp_path):
    run("stream-files --files ~/in --output ~/loaded")
    (tmp_path / "in/trades/b.csv").write_bytes(
        (tmp_path / "in/trades/a.csv").read_bytes()
    )
    write_feed(tmp_path / "in/trades/c.csv", make_booking("TRD-3"))
    run("stream-files --files ~/in --output ~/loaded")
    assert "n=4" in run(
        """sql "SELECT 'n=' || count(*) FROM transactions" --output ~/loaded"""
    )


@pytest.mark.parametrize("line", JOBS, ids=lambda line: line.split()[0])
def test_job_publishes_table_with_expected_row_count(run, spark, tmp_path, line):
    duplicates = [make_booking(trade_repository_ref=None)] * 2
    booking_records = [
        *duplicates,
        make_booking("TRD-2", received_at=datetime(2026, 4, 1)),
    ]
    write_parquet(tmp_path / "bookings/a.parquet", booking_records, schemas.BOOKINGS)
    write_parquet(
        tmp_path / "updates/a.parquet", [update(1, amount=5)], schemas.LIMIT_UPDATES
    )
    write_parquet(tmp_path / "checks/a.parquet", [], schemas.SPOT_CHECKS)
    run(f"{line} --output ~/out")
    table, expected_count = JOBS[line]
    assert (
        TableStore(spark, str(tmp_path / "out")).read(table).count() == expected_count
    )


def test_warehouse_initial_load_incremental_load_and_export(run, spark, tmp_path):
    log = json.loads(
        run(f"warehouse {TRADES} {LIMITS} --output ~/out --run-time 2026-07-01")
    )
    assert (log["run_timestamp"], log["records_rejected"]) == ("2026-07-01T00:00:00", 1)
    write_feed(tmp_path / "july.csv", make_booking("TRD-3"))
    run("warehouse-add --trades ~/july.csv --delivery july --output ~/out")
    run("warehouse-export --output ~/out")
    assert read_exports(spark, str(tmp_path / "out"))["FACT_TRANSACTIONS"].count() == 3


def test_every_report_is_listed_with_a_description(run):
    lines = run("reports").splitlines()
    assert [line.split()[0] for line in lines] == list(REPORTS)
    assert all(line.endswith(".") for line in lines)
