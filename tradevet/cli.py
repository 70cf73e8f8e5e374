"""Command-line interface with one subcommand per job.

The exit status is 0 on success, 2 if the job cannot run on the given arguments or input, and 3 if
a feed fails validation. Any other failure exits with Python's default status of 1.
"""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradevet import schemas
from tradevet.domain import Thresholds
from tradevet.errors import TradevetError
from tradevet.models import booking_errors, instrument_types
from tradevet.operators.cleaning import clean, latest_bookings, standardise
from tradevet.plans import (
    archive,
    exception_register,
    follow_up,
    limit_book,
    lineage,
    named_tables,
    quarantine,
    retention,
    staging,
    trade_book,
    validation,
    volume_monitor,
    warehouse,
    warehouse_increment,
)
from tradevet.queries.index import REPORTS
from tradevet.rules.comparison import compare_reports
from tradevet.rules.report import SavedReport, materialise_summary, compute_verdict
from tradevet.session import build_session
from tradevet.sources.feeds import FeedPaths, is_parquet, read_limits
from tradevet.sources.landing import LandingFolder
from tradevet.sources.scratch import get_checkpoint_dir
from tradevet.sources.store import TableStore
from tradevet.streaming import (
    bursts,
    deadlines,
    file_ingest,
    limit_alerts,
    live_book,
    screening,
)
from tradevet.streaming.runner import read_folder_stream

EXIT_CANNOT_RUN = 2
EXIT_REJECTED = 3

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], int | None]

_FEED_HELP = "a CSV file or folder, a .parquet table, or the output of 'stage'"
_OPTIONS: dict[str, dict[str, Any]] = {
    "--trades": {"required": True, "help": f"the trade feed: {_FEED_HELP}"},
    "--limits": {"required": True, "help": f"the credit limits: {_FEED_HELP}"},
    "--positions": {"required": True, "help": f"the position snapshots: {_FEED_HELP}"},
    "--single-line": {
        "action": "store_true",
        "help": "no CSV value holds a line break, so large files can be read in parallel",
    },
    "--files": {
        "required": True,
        "help": "a folder of CSV files under trades/, limits/ and positions/, or a .parquet table "
        "with one row per file",
    },
    "--bookings": {
        "required": True,
        "help": "a folder of Parquet bookings with received_at",
    },
    "--updates": {"required": True, "help": "a folder of Parquet limit updates"},
    "--spot-checks": {"required": True, "help": "a Parquet table of manual checks"},
    "--book": {
        "required": True,
        "help": "the output of 'merge-trades' or 'stream-trades'",
    },
    "--staging": {"required": True, "help": "the output of 'stage'"},
    "--baseline": {
        "required": True,
        "help": "the output of the validation to compare with",
    },
    "--delivery": {
        "required": True,
        "help": "a name for this delivery; a repeat is skipped",
    },
    "--output": {"required": True, "help": "the job's output folder"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run (default: now)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the business date",
    },
    "--test-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "trades dealt from this day on are held out to test the model",
    },
    "--tolerance": {
        "type": Decimal,
        "default": Thresholds.tolerance,
        "help": "for V7 and V9",
    },
    "--large-trade": {
        "type": Decimal,
        "default": Thresholds.large_trade,
        "help": "for V11",
    },
    "--pending-days": {
        "type": int,
        "default": Thresholds.pending_days,
        "help": "for V12",
    },
    "--clearing": {"type": Decimal, "default": Thresholds.clearing, "help": "for V14"},
    "--interval": {
        "help": "keep running, e.g. every '1 minute' (default: catch up, then stop)"
    },
    "--max-files": {"type": int, "help": "the most files to take into one batch"},
    "--max-lag-minutes": {
        "type": int,
        "help": "how long a quiet stream may hold up the other",
    },
    "--final": {
        "action": "store_true",
        "help": "both feeds have ended; settle their last rows too",
    },
    "--rules": {"nargs": "+", "required": True, "help": "rule ids, such as V13 V4_V5"},
    "--data": {"required": True, "help": "a folder of the standard tables"},
    "--save-to": {"help": "write the whole result to this new Parquet folder"},
    "name": {
        "choices": REPORTS,
        "metavar": "name",
        "help": "one of those that 'reports' lists",
    },
    "statement": {"help": "a Spark SQL query over the job's tables"},
}
_COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def _command(name: str, options: str = "") -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options.split())
        return handler

    return register


def _get_feed_paths(args: Arguments) -> FeedPaths:
    options = vars(args)
    return FeedPaths(
        args.trades,
        options.get("limits"),
        options.get("positions"),
        not args.single_line,
    )


def _get_run_time(args: Arguments) -> datetime:
    return args.run_time or datetime.now()


def _read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    if is_parquet(path):
        return spark.read.schema(schemas.DELIVERED_FILES).parquet(path)
    return LandingFolder(spark, path).files()


def _read_bookings_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_folder_stream(spark, args.bookings, schemas.BOOKINGS, args.max_files)


def _show_or_save(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=100)


def _show_verdict(summary: DataFrame, run_time: datetime) -> int:
    results = materialise_summary(summary)
    _show_or_save(
        results.orderBy("ordinal").select(
            "rule_id", "status", "passed", "failed", "description"
        )
    )
    verdict = compute_verdict(results, run_time).first()
    print(f"{verdict.overall_status}: {verdict.recommendation}")
    return EXIT_REJECTED if verdict.rules_failed else 0


def _show_applied(applied: bool) -> None:
    print("applied" if applied else "already applied; nothing changed")


def _show_skipped_files(store: TableStore) -> None:
    table = staging.SKIPPED_FILES
    if table in store and (count := store.read(table).count()):
        print(f"{count} file(s) were set aside; the table {table} says why")


def _show_json(document: Any) -> None:
    print(json.dumps(document, indent=2))


@_command("archive", "--files --output")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the delivered files byte for byte, with a manifest."""
    store = TableStore(spark, args.output)
    _show_applied(
        archive.archive_files(_read_delivered_files(spark, args.files), store)
    )
    _show_skipped_files(store)


@_command("stage", "--files --output")
def _stage(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the staging tables with records from the delivered files."""
    store = TableStore(spark, args.output)
    staging.load_staging(_read_delivered_files(spark, args.files), store)
    staging.publish_staging(store)
    _show_or_save(staging.describe_staging(store))
    _show_skipped_files(store)


@_command("exception-lists", "--staging --output")
def _save_exception_lists(spark: SparkSession, args: Arguments) -> None:
    """Save the six exception lists for the staged records."""
    _show_json(
        follow_up.save_exception_lists(TableStore(spark, args.staging), args.output)
    )


@_command("trace", "--files --output")
def _trace(spark: SparkSession, args: Arguments) -> None:
    """Save the clean trades with lineage to their source file and record."""
    store = TableStore(spark, args.output)
    lineage.trace_trades(_read_delivered_files(spark, args.files), store)
    _show_skipped_files(store)


@_command("check", "--trades --limits --single-line")
def _check(spark: SparkSession, args: Arguments) -> int:
    """Approve or reject a feed without saving a report."""
    return _show_verdict(
        validation.check_feed(spark, _get_feed_paths(args)), datetime.now()
    )


@_command("validate", "--trades --limits --output --run-time --single-line")
def _validate(spark: SparkSession, args: Arguments) -> int:
    """Validate the raw feed and save the report."""
    run_time = _get_run_time(args)
    report = validation.validate_feed(
        spark, _get_feed_paths(args), args.output, run_time
    )
    return _show_verdict(report.summary(), run_time)


@_command("validate-clean", "--trades --limits --output --run-time --single-line")
def _validate_clean(spark: SparkSession, args: Arguments) -> int:
    """Profile and clean the feed, validate the clean trades and save the report."""
    run_time = _get_run_time(args)
    report = validation.validate_after_cleaning(
        spark, _get_feed_paths(args), args.output, run_time
    )
    _show_json(report.document["cleaning"])
    return _show_verdict(report.summary(), run_time)


@_command(
    "validate-all",
    "--trades --limits --positions --output --as-of --run-time --single-line "
    "--tolerance --large-trade --pending-days --clearing",
)
def _validate_all(spark: SparkSession, args: Arguments) -> int:
    """Clean the feed with an audit trail, run all fifteen rules and save the report."""
    run_time = _get_run_time(args)
    thresholds = Thresholds(
        args.tolerance, args.large_trade, args.clearing, args.pending_days
    )
    report = validation.validate_in_full(
        spark, _get_feed_paths(args), args.output, run_time, args.as_of, thresholds
    )
    _show_json(report.document["cleaning"])
    return _show_verdict(report.summary(), run_time)


@_command("drill-down", "--output --rules --save-to")
def _drill_down(spark: SparkSession, args: Arguments) -> None:
    """Show the failing records from a saved validation run."""
    _show_or_save(SavedReport(spark, args.output).drill_down(args.rules), args.save_to)


@_command("compare-reports", "--baseline --output --save-to")
def _compare_reports(spark: SparkSession, args: Arguments) -> None:
    """Show how a saved validation report differs from a baseline report."""
    baseline = SavedReport(spark, args.baseline)
    current = SavedReport(spark, args.output)
    _show_or_save(
        compare_reports(baseline, current).orderBy("matches_baseline", "rule_id"),
        args.save_to,
    )


@_command("quarantine", "--trades --limits --output --single-line")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Publish the clean trades that pass every row-level rule and quarantine the rest."""
    feeds = _get_feed_paths(args).read(spark)
    store = TableStore(spark, args.output)
    _show_json(quarantine.publish_with_quarantine(feeds.trades, feeds.limits, store))


@_command("warehouse", "--trades --limits --output --run-time --single-line")
def _load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Build, publish and export the star schema, or resume an interrupted load."""
    store = TableStore(spark, args.output)
    _show_json(
        warehouse.load_warehouse(store, _get_feed_paths(args), _get_run_time(args))
    )


@_command("warehouse-add", "--trades --delivery --output --run-time --single-line")
def _add_to_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load a delivery into an existing warehouse, preserving surrogate keys."""
    store = TableStore(spark, args.output)
    bookings = _get_feed_paths(args).read(spark).trades
    _show_applied(
        warehouse_increment.add_delivery(
            store, bookings, args.delivery, _get_run_time(args)
        )
    )


@_command("warehouse-export", "--output")
def _export_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Export the warehouse's current tables to their fixed paths, as CSV and Parquet."""
    _show_json(warehouse.export_star(TableStore(spark, args.output)))


@_command("publish", "--files --trades --limits --output --run-time --single-line")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Stage the files, load the warehouse and publish all eight tables as plain Parquet."""
    files = _read_delivered_files(spark, args.files)
    store = TableStore(spark, args.output)
    named_tables.publish_all(files, _get_feed_paths(args), store, _get_run_time(args))
    published = named_tables.describe_published(spark, args.output)
    _show_or_save(published.select("table_name", "row_count").distinct())


@_command("merge-trades", "--trades --delivery --output --single-line")
def _merge_trades(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery into the stored trade book."""
    store = TableStore(spark, args.output)
    bookings = _get_feed_paths(args).read(spark).trades
    _show_applied(trade_book.apply_delivery(store, bookings, args.delivery))


@_command("merge-limits", "--limits --updates --delivery --output")
def _merge_limits(spark: SparkSession, args: Arguments) -> None:
    """Merge approvals and revocations into the stored limits."""
    store = TableStore(spark, args.output)
    limit_book.initialise_limit_book(store, read_limits(spark, args.limits))
    updates = spark.read.schema(schemas.LIMIT_UPDATES).parquet(args.updates)
    _show_applied(limit_book.apply_updates(store, updates, args.delivery))


@_command("register-exceptions", "--book --limits --as-of --output")
def _register_exceptions(spark: SparkSession, args: Arguments) -> None:
    """Validate the trade book and open, close or reopen its exceptions."""
    trades = trade_book.current_trades(TableStore(spark, args.book))
    store = TableStore(spark, args.output)
    limits = read_limits(spark, args.limits)
    _show_applied(exception_register.record_run(store, trades, limits, args.as_of))


@_command("track-volumes", "--bookings --delivery --output")
def _track_volumes(spark: SparkSession, args: Arguments) -> None:
    """Add a delivery to the monthly counts of distinct trades and counterparties."""
    store = TableStore(spark, args.output)
    bookings = spark.read.schema(schemas.BOOKINGS).parquet(args.bookings)
    _show_applied(volume_monitor.update_sketches(store, bookings, args.delivery))
    _show_or_save(volume_monitor.monthly_volumes(store))


@_command("score-errors", "--trades --spot-checks --test-from --output --single-line")
def _score_errors(spark: SparkSession, args: Arguments) -> None:
    """Train a booking error model on spot checks and score all trades."""
    store = TableStore(spark, args.output)
    trades = clean(_get_feed_paths(args).read(spark).trades)
    spot_checks = spark.read.schema(schemas.SPOT_CHECKS).parquet(args.spot_checks)
    _show_json(
        booking_errors.train_and_score(trades, spot_checks, store, args.test_from)
    )


@_command("suggest-instruments", "--trades --test-from --output --single-line")
def _suggest_instruments(spark: SparkSession, args: Arguments) -> None:
    """Suggest a permitted instrument for each trade rejected during cleaning."""
    store = TableStore(spark, args.output)
    latest = latest_bookings(standardise(_get_feed_paths(args).read(spark).trades))
    _show_json(instrument_types.train_and_suggest(latest, store, args.test_from))


@_command("stream-files", "--files --output --interval")
def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest trade files as they arrive, deduplicating them by content."""
    if is_parquet(args.files):
        files = read_folder_stream(spark, args.files, schemas.DELIVERED_FILES)
        file_ingest.start_file_ingest(
            files, args.output, args.interval
        ).awaitTermination()
    else:
        landing = LandingFolder(spark, args.files)
        file_ingest.ingest_landing_folder(landing, args.output, args.interval)


@_command("stream-checks", "--bookings --limits --output --interval --max-files")
def _stream_checks(spark: SparkSession, args: Arguments) -> None:
    """Validate incoming bookings and append every rule failure to an exceptions table."""
    bookings = _read_bookings_stream(spark, args)
    limits = read_limits(spark, args.limits)
    screening.start_screening(
        bookings, limits, args.output, args.interval
    ).awaitTermination()


@_command("stream-quality", "--bookings --limits --output --interval --max-files")
def _stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Maintain daily data quality counts per source, tracking late bookings separately."""
    bookings = _read_bookings_stream(spark, args)
    limits = read_limits(spark, args.limits)
    screening.start_daily_quality(
        bookings, limits, args.output, args.interval
    ).awaitTermination()


@_command("stream-trades", "--bookings --output --interval --max-files")
def _stream_trades(spark: SparkSession, args: Arguments) -> None:
    """Update the trade book from the bookings stream."""
    bookings = _read_bookings_stream(spark, args)
    live_book.start_trade_book(bookings, args.output, args.interval).awaitTermination()


@_command("stream-exposure", "--bookings --limits --output --interval --max-files")
def _stream_exposure(spark: SparkSession, args: Arguments) -> None:
    """Update counterparty exposures and limit breaches from the bookings stream."""
    bookings = _read_bookings_stream(spark, args)
    limits = read_limits(spark, args.limits)
    live_book.start_limit_monitor(
        bookings, limits, args.output, args.interval
    ).awaitTermination()


@_command(
    "stream-alerts",
    "--bookings --updates --limits --output --interval --max-files --max-lag-minutes --final",
)
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert whenever a counterparty breaches its limit or the breach clears."""
    bookings = _read_bookings_stream(spark, args)
    limits = read_limits(spark, args.limits)
    updates = read_folder_stream(
        spark, args.updates, schemas.LIMIT_UPDATES, args.max_files
    )
    max_lag = (
        None
        if args.max_lag_minutes is None
        else timedelta(minutes=args.max_lag_minutes)
    )
    limit_alerts.start_limit_alerts(
        bookings, updates, limits, args.output, args.interval, max_lag
    ).awaitTermination()
    if args.final:
        limit_alerts.flush_buffered_events(TableStore(spark, args.output), limits)


@_command("stream-bursts", "--bookings --output --interval --max-files")
def _stream_bursts(spark: SparkSession, args: Arguments) -> None:
    """Detect and record trades that a source repeatedly resends."""
    bookings = _read_bookings_stream(spark, args)
    bursts.start_burst_detection(
        bookings, args.output, args.interval
    ).awaitTermination()


@_command("stream-deadlines", "--bookings --output --interval --max-files")
def _stream_deadlines(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert when an active trade's repository reference is overdue."""
    bookings = _read_bookings_stream(spark, args)
    deadlines.start_deadline_alerts(
        bookings, args.output, args.interval
    ).awaitTermination()


@_command("sql", "statement --output --save-to")
def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Query the tables that a job has published; SHOW VIEWS lists them."""
    TableStore(spark, args.output).create_views()
    _show_or_save(spark.sql(args.statement), args.save_to)


@_command("retired", "--output")
def _list_retired(spark: SparkSession, args: Arguments) -> None:
    """List the obsolete tables, exports, report runs and models in a job's output."""
    print(*retention.list_obsolete_paths(TableStore(spark, args.output)), sep="\n")


@_command("report", "name --data --save-to")
def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in report on a directory containing the standard tables."""
    _show_or_save(REPORTS[args.name](spark, args.data), args.save_to)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradevet", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("reports", help="List the ready-made reports.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "reports":
        print(
            *(f"{name:32}{report.__doc__}" for name, report in REPORTS.items()),
            sep="\n",
        )
        return 0
    handler, _ = _COMMANDS[args.command]
    spark = spark or build_session(f"tradevet {args.command}")
    try:
        # Fail fast if the cluster has no shared checkpoint directory, before a table exceeds memory.
        get_checkpoint_dir(spark)
        return handler(spark, args) or 0
    except (TradevetError, AnalysisException) as error:
        print(f"tradevet {args.command}: {error}", file=sys.stderr)
        return EXIT_CANNOT_RUN
