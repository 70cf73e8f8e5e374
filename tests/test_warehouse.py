"""Tests for warehouse load recovery, idempotency and incremental updates."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.builders import (
    SimulatedCrash,
    to_multiset,
    make_booking,
    bookings,
    limit,
    limits,
    make_rebooking,
    crash_before_commit,
    spy_on_writes,
    write_parquet,
)
from tradevet import schemas
from tradevet.operators import star
from tradevet.operators.cleaning import clean
from tradevet.plans import warehouse
from tradevet.plans.retention import list_obsolete_paths
from tradevet.plans.warehouse_increment import add_delivery
from tradevet.sources import fixed_paths
from tradevet.sources.feeds import FeedPaths

RUN_TIME = datetime(2026, 7, 1)


def test_date_dimension_uses_calendar_year_and_iso_week(spark):
    trades = clean(bookings(spark, make_booking(trade_date="2024-12-30")))
    row = star.build_date_dimension(trades).filter("date_key = 1").first()
    assert row == (1, date(2024, 12, 30), 2024, 4, 12, "December", 1, "Monday", True)


def test_interrupted_load_resumes_only_if_input_is_unchanged(spark, store, tmp_path):
    def write_trades(*records):
        return write_parquet(tmp_path / "trades.parquet", records, schemas.BOOKINGS)

    def get_run_status():
        return warehouse.read_run_log(spark, store.root).first().status

    paths = FeedPaths(
        write_trades(make_booking()),
        write_parquet(tmp_path / "l.parquet", [limit()], schemas.LIMITS),
    )
    warehouse.begin_load(store, paths, RUN_TIME)
    assert get_run_status() == "RUNNING" and not any(
        table in store for table in star.STAR_TABLES
    )

    write_trades(
        make_booking(),
        make_rebooking(),
        make_booking("TRD-2"),
        make_booking("TRD-3", instrument_type="BOND"),
    )
    with mock.patch.object(
        warehouse, "publish_star", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        warehouse.load_warehouse(store, paths, RUN_TIME)
    with mock.patch.object(warehouse, "store_dimensions", side_effect=AssertionError):
        log = warehouse.load_warehouse(store, paths, RUN_TIME)

    assert get_run_status() == "SUCCESS"
    assert (log["records_input"], log["records_clean"], log["records_rejected"]) == (
        4,
        2,
        2,
    )
    exported = warehouse.read_exports(spark, store.root)
    for table, df in warehouse.read_star(store).items():
        assert df.schema == schemas.STAR_SCHEMAS[table]
        assert to_multiset(exported[table]) == to_multiset(df)


def test_external_readers_see_only_latest_complete_load(spark, store, tmp_path):
    limits_path = write_parquet(tmp_path / "limits.parquet", [limit()], schemas.LIMITS)

    def load_trades(*trade_ids):
        trades_path = write_parquet(
            tmp_path / "trades.parquet", map(make_booking, trade_ids), schemas.BOOKINGS
        )
        warehouse.load_warehouse(store, FeedPaths(trades_path, limits_path), RUN_TIME)

    def read_visible_trade_ids():
        exported_df = spark.read.csv(f"{store.root}/exports/{star.FACT}", header=True)
        published_df = spark.read.parquet(f"{store.root}/published/{star.FACT}")
        assert published_df.schema == schemas.STAR_SCHEMAS[star.FACT]
        return to_multiset(exported_df, "trade_id"), to_multiset(
            published_df, "trade_id"
        )

    load_trades("A", "B")
    with mock.patch.object(
        fixed_paths, "Location", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        load_trades("C")
    assert read_visible_trade_ids() == (to_multiset(["A", "B"]),) * 2
    load_trades("C")
    assert read_visible_trade_ids() == (to_multiset(["C"]),) * 2
    obsolete_counts = to_multiset(
        [Path(path).parent.name for path in list_obsolete_paths(store)]
    )
    assert (obsolete_counts["retired"], obsolete_counts["drafts"]) == (10, 10)


def test_incremental_load_reads_fact_table_once(spark, store):
    warehouse.store_dimensions(
        store, bookings(spark, make_booking("A"), make_booking("B")), limits(spark)
    )
    warehouse.publish_star(store, RUN_TIME)
    changes = bookings(
        spark,
        make_rebooking("A", instrument_type="BOND"),
        make_rebooking("B", status="X"),
    )
    input_files_per_write = []
    with spy_on_writes(lambda df: input_files_per_write.append(df.inputFiles())):
        add_delivery(store, changes, "first", RUN_TIME)
    assert (
        sum(any(star.FACT in file for file in files) for files in input_files_per_write)
        == 1
    )


def test_surrogate_keys_are_stable_and_never_reused(spark, store):
    def load_delivery(name, *records):
        add_delivery(store, bookings(spark, *records), name, RUN_TIME)
        return dict(
            store.read(star.FACT).select("trade_id", "transaction_key").collect()
        )

    warehouse.store_dimensions(
        store, bookings(spark, make_booking("A"), make_booking("B")), limits(spark)
    )
    warehouse.publish_star(store, RUN_TIME)
    initial_dims = {
        table: to_multiset(store.read(table))
        for table in (star.DIM_DATE, star.DIM_CURRENCY)
    }

    amended = make_rebooking("B", trade_date="2020-01-01", notional_currency="CHF")
    changes = (make_rebooking("A", instrument_type="BOND"), amended)
    with crash_before_commit():
        load_delivery("first", *changes)
    assert (
        load_delivery("first", *changes) == load_delivery("first", *changes) == {"B": 1}
    )
    assert load_delivery(
        "second", make_booking("A", booking_timestamp="2026-05-01T00:00:00")
    ) == {"B": 1, "A": 3}

    for table, rows in initial_dims.items():
        assert (
            rows < to_multiset(store.read(table))
            and store.read(table).count() == len(rows) + 1
        )
    amended_row = (
        star.denormalise(warehouse.read_star(store)).filter("trade_id = 'B'").first()
    )
    assert (amended_row.trade_date, amended_row.currency_code) == (
        date(2020, 1, 1),
        "CHF",
    )
