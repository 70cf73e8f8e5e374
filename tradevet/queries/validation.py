"""End-to-end validation runs: rule results, saved reports and handling of failing trades."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.functions.times import truncate_to_day
from tradevet.operators.checks import is_active
from tradevet.operators.cleaning import clean
from tradevet.plans import exception_register, quarantine, trade_book, validation
from tradevet.queries import AS_OF, CUTOFF, RUN_TIME
from tradevet.rules import catalogue, report
from tradevet.rules.comparison import compare_reports
from tradevet.rules.rule import Rule, summarise
from tradevet.sources.feeds import Feeds
from tradevet.sources.replay import write_csv_feeds, filter_received_before
from tradevet.sources.scratch import materialise, create_scratch_folder
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables

MONTHLY_RUNS = (date(2026, 4, 1), date(2026, 5, 1), date(2026, 6, 1), date(2026, 7, 1))


def rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and status of each feed suite rule on the raw bookings."""
    tables = Tables(spark, data_dir)
    return summarise(catalogue.feed_suite(), Feeds(tables.bookings, tables.limits))


def failed_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed feed suite rules, in suite order."""
    return report.failures_only(rule_results(spark, data_dir))


def results_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed suite's rule ids and counts of rules run and failed per category."""
    failed_results = F.filter("results", lambda result: result["status"] == "FAIL")
    return report.by_category(rule_results(spark, data_dir)).select(
        "category",
        F.array_join("results.rule_id", ",").alias("rule_ids"),
        F.size("results").alias("rules_run"),
        F.size(failed_results).alias("rules_failed"),
    )


def feed_verdict(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report whether the CSV trade feed is approved for downstream use."""
    tables = Tables(spark, data_dir)
    paths = write_csv_feeds(tables.bookings, tables.limits)
    return report.compute_verdict(validation.check_feed(spark, paths), run_time)


def feed_validation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate the raw CSV feed and return the saved results."""
    tables = Tables(spark, data_dir)
    paths = write_csv_feeds(tables.bookings, tables.limits)
    saved_report = validation.validate_feed(
        spark, paths, create_scratch_folder(spark, "report"), run_time
    )
    return saved_report.summary().drop("regulatory_note")


def clean_validation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Profile, clean and validate the CSV feed, and return the saved results."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "report")
    paths = write_csv_feeds(tables.bookings, tables.limits)
    saved_report = validation.validate_after_cleaning(
        spark, paths, output_dir, run_time
    )
    return saved_report.summary().drop("regulatory_note")


def full_validation(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return saved results of all built-in rules on the three CSV feeds after audited cleaning."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "report")
    paths = write_csv_feeds(tables.bookings, tables.limits, tables.positions)
    saved_report = validation.validate_in_full(
        spark, paths, output_dir, run_time, as_of
    )
    return saved_report.summary().drop("regulatory_note")


def changes_since_baseline(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compare the full validation report with a baseline report as of the cutoff."""
    tables = Tables(spark, data_dir)

    def validate(
        bookings: DataFrame, positions: DataFrame, run_time: datetime
    ) -> report.SavedReport:
        paths = write_csv_feeds(bookings, tables.limits, positions)
        output_dir = create_scratch_folder(spark, "report")
        as_of = run_time.date() - timedelta(days=1)
        return validation.validate_in_full(spark, paths, output_dir, run_time, as_of)

    baseline_positions = tables.positions.filter(
        F.col("report_date") < F.lit(cutoff.date())
    )
    baseline = validate(
        filter_received_before(tables.bookings, cutoff), baseline_positions, cutoff
    )
    return compare_reports(
        baseline, validate(tables.bookings, tables.positions, RUN_TIME)
    )


def saved_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the feed's JSON report entries with record counts from the referenced files."""
    paths = Tables(spark, data_dir).feed_paths
    saved_report = validation.validate_feed(
        spark, paths, create_scratch_folder(spark, "report"), RUN_TIME
    )
    entries = saved_report.entries().join(saved_report.records_saved(), "rule_id")
    entry_cols = (
        "section",
        "rule_id",
        "category",
        "list_position",
        "passed",
        "failed",
        "status",
    )
    has_note = F.col("regulatory_note").isNotNull().alias("has_regulatory_note")
    return entries.select(*entry_cols, "records_saved", has_note)


def saved_failures(
    spark: SparkSession, data_dir: str, rule_ids: Sequence[str] = ("V4_V5", "V13")
) -> DataFrame:
    """Return the cleaned trades that fail the given rules, read back from a saved run."""
    output_dir = create_scratch_folder(spark, "report")
    validation.validate_after_cleaning(
        spark, Tables(spark, data_dir).feed_paths, output_dir, RUN_TIME
    )
    return report.SavedReport(spark, output_dir).drill_down(rule_ids)


def _build_lifecycle_suite(as_of: date) -> list[Rule]:
    return [
        catalogue.reported_to_repository(),
        catalogue.within_credit_limit(),
        Rule(
            "X1",
            "LIFECYCLE",
            "No active trade is past its maturity",
            requires=("trade_id", "status", "maturity_date"),
            scope=is_active(),
            fails=F.col("maturity_date") < F.lit(as_of),
            evidence=("trade_id", "maturity_date"),
        ),
        Rule(
            "X2",
            "LIFECYCLE",
            "No trade is dealt on a weekend",
            requires=("trade_id", "trade_date"),
            fails=F.weekday("trade_date") >= 5,
            evidence=("trade_id", "trade_date"),
        ),
        Rule(
            "X3",
            catalogue.FINANCIAL_LOGIC,
            "An FX forward exchanges two different currencies",
            requires=("trade_id", "instrument_type", "base_currency", "quote_currency"),
            scope=F.col("instrument_type") == "FX_FORWARD",
            fails=F.col("base_currency") == F.col("quote_currency"),
            evidence=("trade_id", "base_currency"),
        ),
    ]


def lifecycle_suite_results(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the saved results of a suite combining built-in rules with a desk's custom rules."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "report")
    feeds = Feeds(materialise(clean(tables.bookings)), tables.limits)
    saved_report = report.save_report(
        _build_lifecycle_suite(as_of), feeds, output_dir, RUN_TIME
    )
    return saved_report.summary().drop("description", "regulatory_note")


def quarantine_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trade's destination (published or quarantined) and failed rules."""
    tables = Tables(spark, data_dir)
    store = TableStore.temporary(spark)
    quarantine.publish_with_quarantine(tables.bookings, tables.limits, store)
    published = store.read(quarantine.PUBLISHED).withColumns(
        {"destination": F.lit("PUBLISHED"), "failed_rules": F.lit("")}
    )
    quarantined = store.read(quarantine.QUARANTINED).withColumn(
        "destination", F.lit("QUARANTINED")
    )
    all_trades = published.unionByName(quarantined)
    return all_trades.select(
        "trade_id", "destination", "failed_rules", "counterparty_id", "status"
    )


def registered_exceptions(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MONTHLY_RUNS
) -> DataFrame:
    """Return the exception register after validating bookings received before each run date."""
    tables = Tables(spark, data_dir)
    book_store = TableStore.temporary(spark)
    register_store = TableStore.temporary(spark)
    unprocessed = tables.bookings
    for run_date in run_dates:
        has_arrived = truncate_to_day("received_at") < F.lit(run_date)
        trade_book.apply_delivery(
            book_store, unprocessed.filter(has_arrived), run_date.isoformat()
        )
        unprocessed = unprocessed.filter(~has_arrived)
        trades = trade_book.current_trades(book_store)
        exception_register.record_run(register_store, trades, tables.limits, run_date)
    return register_store.read(exception_register.REGISTER)
