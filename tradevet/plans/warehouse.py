"""Full warehouse load: clean the feed, build, publish and export the star schema, and log the run.

No validation rules run here, so trades that would fail them still reach the fact table. The load
has two phases. The first writes the clean trades and the dimensions to pending tables that readers
do not see; the second builds the fact table and publishes all five tables atomically. A restart
with the same input files skips the first phase if it has already completed.
"""

from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet import schemas
from tradevet.functions.times import timestamp_ntz_literal
from tradevet.operators import star
from tradevet.operators.cleaning import (
    is_permitted_instrument,
    filter_permitted_instruments,
)
from tradevet.parallel import run_concurrently
from tradevet.plans.trade_book import BOOK, BOOK_KEY, build_book_entries
from tradevet.sources import fixed_paths
from tradevet.sources.csv_tables import read_csv
from tradevet.sources.feeds import FeedPaths, is_parquet
from tradevet.sources.files import Location, compute_fingerprint
from tradevet.sources.store import TableStore

RUN_LOG_FILE = "pipeline_run_log.json"
# Fact table change log for the latest incremental load.
LAST_CHANGES = "last_changes"

_RUN_LOG_SCHEMA = (
    "run_timestamp TIMESTAMP_NTZ, status STRING, records_input BIGINT, records_clean BIGINT, "
    "records_rejected BIGINT, tables_loaded ARRAY<STRING>, warehouse_db STRING"
)


def _pending_table_name(table: str) -> str:
    return f"pending_{table}"


def store_dimensions(
    store: TableStore,
    bookings: DataFrame,
    limits: DataFrame,
    input_fingerprint: str | None = None,
    *,
    one_pass: bool = False,
) -> None:
    """Write the trade book and dimensions to pending tables (phase one of a load).

    ``input_fingerprint`` lets a restarted load detect that its input is unchanged.
    See ``merge_bookings`` for ``one_pass``.
    """
    entries = build_book_entries(bookings, one_pass=one_pass)
    with store.commit(pending_input=input_fingerprint) as commit:
        book = commit.replace(
            _pending_table_name(BOOK), entries, BOOK_KEY, regroup=False
        )
        star.build_dimensions(
            filter_permitted_instruments(book),
            limits,
            lambda table, df: commit.replace(_pending_table_name(table), df),
        )


def publish_star(store: TableStore, run_time: datetime) -> None:
    """Build the fact table and atomically replace all star schema tables (phase two of a load)."""
    dimensions = {
        table: store.read(_pending_table_name(table)) for table in star.DIMENSIONS
    }
    keyed_trades = star.with_transaction_keys(store.read(_pending_table_name(BOOK)))
    with store.commit(pending_input=None, deliveries=[]) as commit:
        facts = star.build_fact_rows(
            keyed_trades, dimensions, timestamp_ntz_literal(run_time)
        )
        stored_facts = commit.replace(star.FACT, facts, BOOK_KEY, regroup=False)
        commit.progress["last_key"] = stored_facts.count()
        for table in (BOOK, *star.DIMENSIONS):
            commit.rename(_pending_table_name(table), table)
        commit.withdraw(LAST_CHANGES)


def read_star(store: TableStore) -> star.Star:
    """Read the five published star schema tables."""
    return {table: store.read(table) for table in star.STAR_TABLES}


def export_star(store: TableStore) -> dict[str, dict[str, str]]:
    """Overwrite the five tables' CSV (with header) and Parquet exports at their fixed paths."""
    tables = read_star(store)
    publishers = {
        "csv": fixed_paths.publish_csv,
        "parquet": fixed_paths.publish_parquet,
    }
    write_actions = [
        partial(publish, tables, store.root) for publish in publishers.values()
    ]
    return dict(zip(publishers, run_concurrently(store.spark, write_actions)))


def read_exports(spark: SparkSession, output: str) -> star.Star:
    """Read the star schema's CSV exports, treating empty strings as null as a dashboard would."""
    return {
        table: read_csv(spark, f"{output}/{fixed_paths.CSV}/{table}", schema).replace(
            "", None
        )
        for table, schema in schemas.STAR_SCHEMAS.items()
    }


def _write_run_log(
    store: TableStore, run_time: datetime, status: str, **metrics: Any
) -> dict[str, Any]:
    entry = {"run_timestamp": run_time.isoformat(), "status": status, **metrics}
    entry["warehouse_db"] = store.root
    Location(store.spark, f"{store.root}/{RUN_LOG_FILE}").write_json(
        entry, replace=True
    )
    return entry


def read_run_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest run log as a single-row DataFrame."""
    return spark.read.schema(_RUN_LOG_SCHEMA).json(
        f"{output}/{RUN_LOG_FILE}", multiLine=True
    )


def begin_load(store: TableStore, paths: FeedPaths, run_time: datetime) -> None:
    """Log the load as RUNNING and run phase one, unless an interrupted run already completed it."""
    _write_run_log(store, run_time, "RUNNING")
    input_fingerprint = compute_fingerprint(store.spark, paths.trades, paths.limits)
    if store.progress.get("pending_input") != input_fingerprint:
        feeds = paths.read(store.spark)
        is_csv = not is_parquet(paths.trades)
        store_dimensions(
            store, feeds.trades, feeds.limits, input_fingerprint, one_pass=is_csv
        )


def load_warehouse(
    store: TableStore, paths: FeedPaths, run_time: datetime
) -> dict[str, Any]:
    """Run or resume a full load and return its log. SUCCESS is logged only after all writes."""
    begin_load(store, paths, run_time)
    publish_star(store, run_time)
    rejected_per_trade = F.col("bookings_seen") - is_permitted_instrument(
        F.col("instrument_type")
    ).cast("int")
    totals = store.read(BOOK, with_deleted=True).agg(
        F.sum("bookings_seen"), F.sum(rejected_per_trade)
    )
    _, (input_count, rejected_count) = run_concurrently(
        store.spark, [partial(export_star, store), totals.first]
    )
    return _write_run_log(
        store,
        run_time,
        "SUCCESS",
        records_input=input_count or 0,
        records_clean=store.progress["last_key"],
        records_rejected=rejected_count or 0,
        tables_loaded=list(star.STAR_TABLES),
    )
