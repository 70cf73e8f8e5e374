"""Tests for write and shuffle volume per booking. All bookings are synthetic."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    to_multiset,
    make_booking,
    make_df,
    limit,
    limits,
    make_rebooking,
    update,
    spy_on_writes,
    write_parquet,
)
from tradevet.operators import star
from tradevet.operators.checks import with_failed_rules
from tradevet.operators.cleaning import audit_cleaning, clean
from tradevet.operators.joins import lookup_each, lookup_each_partial_broadcast
from tradevet.plans import trade_book, warehouse, warehouse_increment
from tradevet.plans.validation import clean_with_audit_trail
from tradevet.queries import streams
from tradevet.queries.warehouse import exported_star_schema
from tradevet.schemas import BOOKINGS, LIMIT_UPDATES, LIMITS, TRADE_COLUMNS
from tradevet.session import MAX_ROWS_PER_KEY
from tradevet.sources.files import Location
from tradevet.sources.replay import write_csv_feeds
from tradevet.sources.store import TableStore
from tradevet.streaming import bursts, limit_alerts, live_book, runner
from tradevet.streaming.runner import (
    backfill,
    backfill_in_place,
    start_micro_batch_writer,
)

TRADE_COUNT = 4000
START = datetime(2026, 3, 2, 11)


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled and a threshold too low to broadcast the feed."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture
def feed(session, tmp_path):
    """Return trades received over three hours, 1% of which are rebooked a day later."""
    records = [
        make_booking(f"TRD-{n}", received_at=START + timedelta(hours=n % 3))
        for n in range(TRADE_COUNT)
    ]
    records += [
        make_rebooking(f"TRD-{n}", status="SETTLED") for n in range(0, TRADE_COUNT, 100)
    ]
    return session.read.parquet(
        write_parquet(tmp_path / "feed.parquet", records, BOOKINGS)
    )


@pytest.fixture
def store(session, tmp_path):
    return TableStore(session, str(tmp_path / "store"))


@pytest.fixture
def small_dimensions(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")


@pytest.fixture
def many_limits(session, tmp_path):
    """Return a counterparty limits table that exceeds the broadcast threshold."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    records = [
        limit(f"CP{n}") | {"counterparty_name": f"Bank {n}"} for n in range(1000)
    ]
    path = tmp_path / "counterparty_limits.parquet"
    return session.read.parquet(write_parquet(path, records, LIMITS))


@pytest.fixture
def banks(tmp_path):
    """Write skewed trades and return a mapping of trade ID to counterparty ID.

    Five counterparties account for most trades, and some are missing from the limits table.
    """
    counterparty_ids = (
        [None] * 100 + ["XX"] * 100 + [f"CP{n}" for n in range(900, 1100)]
    )
    counterparty_ids += [
        f"CP{n % 5}" for n in range(TRADE_COUNT - len(counterparty_ids))
    ]
    counterparty_by_trade = {
        f"TRD-{n}": counterparty_id
        for n, counterparty_id in enumerate(counterparty_ids)
    }
    records = [
        make_booking(trade_id, counterparty_id=counterparty_id)
        for trade_id, counterparty_id in counterparty_by_trade.items()
    ]
    write_parquet(tmp_path / "raw_transactions.parquet", records, BOOKINGS)
    return counterparty_by_trade


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_exchange_bytes(node):
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_exchange_bytes(children.apply(index))
            for index in range(children.size())
        )

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return sum_exchange_bytes(execution.executedPlan())


@contextmanager
def assert_shuffle_at_most(bytes_per_trade):
    """Assert that all writes in the block together shuffle at most `bytes_per_trade` per trade.

    For reference, a full trade row takes over 200 bytes.
    """
    shuffle_sizes = []
    with spy_on_writes(lambda df: shuffle_sizes.append(measure_shuffle_bytes(df))):
        yield
    assert shuffle_sizes and sum(shuffle_sizes) / TRADE_COUNT <= bytes_per_trade


def test_csv_feed_is_compressed_and_round_trips(session, feed):
    paths = write_csv_feeds(feed, limits(session))
    assert Location(session, paths.trades).size() < 20 * TRADE_COUNT
    assert to_multiset(paths.read(session).trades) == to_multiset(feed, *TRADE_COLUMNS)


def test_fact_table_is_shuffled_only_to_assign_surrogate_keys(
    session, feed, store, small_dimensions
):
    warehouse.store_dimensions(store, feed, limits(session))
    with assert_shuffle_at_most(250):
        warehouse.publish_star(store, START)
    assert to_multiset(store.read(star.FACT), "transaction_key") == to_multiset(
        list(range(1, TRADE_COUNT + 1))
    )


def test_audit_ranks_only_duplicate_bookings(feed):
    audited_df = audit_cleaning(feed)
    assert measure_shuffle_bytes(audited_df) < 50 * TRADE_COUNT
    assert to_multiset(audited_df, "disposition") == {
        "KEPT": TRADE_COUNT,
        "SUPERSEDED": TRADE_COUNT // 100,
    }


def test_audited_trades_are_stored_as_zstd_parquet(feed, store):
    with assert_shuffle_at_most(100):
        trades_df = clean_with_audit_trail(feed, store)
    assert {file.endswith(".zstd.parquet") for file in trades_df.inputFiles()} == {True}
    assert to_multiset(trades_df) == to_multiset(clean(feed))


def test_reading_trade_book_does_not_shuffle_unchanged_trades(feed, store):
    for status in ("ACTIVE", "SETTLED"):
        trade_book.apply_delivery(store, feed.filter(feed.status == status), status)
    trades_df = trade_book.current_trades(store)
    assert measure_shuffle_bytes(trades_df) < 50 * TRADE_COUNT
    assert to_multiset(trades_df, *TRADE_COLUMNS) == to_multiset(clean(feed))


def test_row_rules_shuffle_only_flags_for_limits_join(session, feed):
    failed_rules_df = with_failed_rules(feed, limits(session)).select(
        "trade_id", "failed_rules"
    )
    assert measure_shuffle_bytes(failed_rules_df) < 120 * TRADE_COUNT


def test_apply_delivery_shuffles_only_rebooked_trades(feed, store):
    delivery_filters = ["hour(received_at) = 12", "day(received_at) = 3"]
    delivery_filters.append(f"NOT ({' OR '.join(delivery_filters)})")
    with assert_shuffle_at_most(150):
        for condition in delivery_filters:
            trade_book.apply_delivery(store, feed.filter(condition), condition)
    trades_df = trade_book.current_trades(store)
    assert measure_shuffle_bytes(trades_df) < 50 * TRADE_COUNT
    assert to_multiset(trades_df, *TRADE_COLUMNS) == to_multiset(clean(feed))
    assert to_multiset(trades_df, "bookings_seen") == {
        1: TRADE_COUNT - TRADE_COUNT // 100,
        2: TRADE_COUNT // 100,
    }


def test_limit_alerts_keep_timelines_only_for_rebooked_trades(session, feed):
    updates_df = make_df(
        session, [update(1, received_at=START + timedelta(days=5))], LIMIT_UPDATES
    )
    start_query = partial(limit_alerts.start_limit_alerts, limits=limits(session))
    with assert_shuffle_at_most(150):
        store = backfill(start_query, feed, updates_df, min_waves=1)
    assert to_multiset(
        store.read(limit_alerts.ALERTS), "alert_at", "alert"
    ) == to_multiset([(START, "BREACH")])


def test_load_parses_and_shuffles_csv_feed_once(session, feed, store):
    paths = write_csv_feeds(feed, limits(session))
    input_files = []
    with assert_shuffle_at_most(500), spy_on_writes(
        lambda df: input_files.append(df.inputFiles())
    ):
        warehouse.begin_load(store, paths, START)
    assert sum(any("/trades/" in file for file in files) for files in input_files) == 1


def test_listing_changes_does_not_shuffle_unchanged_facts(
    session, feed, store, small_dimensions
):
    warehouse.store_dimensions(store, feed.filter("status = 'ACTIVE'"), limits(session))
    warehouse.publish_star(store, START)
    warehouse_increment.add_delivery(
        store, feed.filter("status = 'SETTLED'"), "later", START
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    facts_df = warehouse_increment.facts_with_last_change(store)
    assert measure_shuffle_bytes(facts_df) < 50 * TRADE_COUNT
    updated_count = TRADE_COUNT // 100
    assert to_multiset(facts_df, "change_type") == {
        "UPDATED": updated_count,
        "UNCHANGED": TRADE_COUNT - updated_count,
    }


def test_live_book_shuffles_only_rebooked_trades(feed):
    with assert_shuffle_at_most(150):
        store = backfill(live_book.start_trade_book, feed, min_waves=2)
    assert to_multiset(trade_book.current_trades(store), *TRADE_COLUMNS) == to_multiset(
        clean(feed)
    )


def test_burst_backfill_splits_history_into_size_limited_batches(session, feed):
    half_feed_bytes = Location(session, feed.inputFiles()[0]).size() // 2 + 1
    start_calls = []

    def start_query(stream, output):
        start_calls.append(output)
        return bursts.start_burst_detection(stream, output)

    store = backfill(start_query, feed, min_waves=1, wave_bytes=half_feed_bytes)
    assert len(start_calls) == 2 and to_multiset(
        bursts.read_all_bursts(store), "bookings"
    ) == {2: TRADE_COUNT // 100}


def test_limit_monitor_shuffles_only_rebooked_trades(session, feed):
    start_query = partial(live_book.start_limit_monitor, limits=limits(session))
    with assert_shuffle_at_most(150):
        store = backfill(start_query, feed, min_waves=2)
    assert to_multiset(store.read(live_book.EXPOSURES), "active_trades") == to_multiset(
        [TRADE_COUNT - TRADE_COUNT // 100]
    )


def test_parquet_load_shuffles_only_rebooked_trades(session, feed, store):
    with assert_shuffle_at_most(100):
        warehouse.store_dimensions(store, feed, limits(session))


def test_live_book_streams_table_without_copying_it(spark, tmp_path):
    path = tmp_path / "raw_transactions.parquet"
    records = [
        make_rebooking(status="SETTLED"),
        make_booking(),
        make_booking(None),
        make_booking("TRD-2"),
    ]
    for index, record in enumerate(records * 2):
        write_parquet(path / f"{index}.parquet", [record], BOOKINGS)
    written_columns = set()
    with spy_on_writes(lambda df: written_columns.update(df.columns)):
        trades_df = streams.streamed_trades(spark.newSession(), str(tmp_path))
    assert "trade_id" in written_columns and "received_at" not in written_columns
    assert to_multiset(trades_df) == to_multiset(clean(spark.read.parquet(str(path))))


@pytest.mark.parametrize(
    "names",
    [
        ["a", "a.a", "a-a", "b_1", "b_10", "c", "d", "_hidden"],
        ["a,b", "{c}", "d[1]", "e*", "f 100%", "g^!+(é)", "h"],
        ["day=1/a", "day=1/b", "day=2/a", "day=2/b"],
        ["only"],
    ],
)
def test_backfill_in_place_ingests_rows_exactly_once_across_restarts(
    spark, tmp_path, names
):
    path, start_calls = tmp_path / "history", []
    for name in names:
        records = [
            make_booking(name, received_at=START + timedelta(hours=n)) for n in range(6)
        ]
        write_parquet(path / f"{name}.parquet", records, BOOKINGS)

    def start_query(stream, output):
        start_calls.append(output)
        return start_micro_batch_writer(
            stream, output, lambda batch_df, commit: commit.append("seen", batch_df)
        )

    store = backfill_in_place(start_query, spark, str(path), BOOKINGS)
    assert len(start_calls) == 3 and store.progress["batch_id"] == 2
    assert to_multiset(store.read("seen"), "trade_id") == {
        name: 6 for name in names if name != "_hidden"
    }


@pytest.mark.parametrize("chosen_partitions", [None, 2])
def test_deadline_state_per_partition_is_bounded(
    spark, tmp_path, monkeypatch, chosen_partitions
):
    session, num_splits = spark.newSession(), 6 * spark.sparkContext.defaultParallelism
    if chosen_partitions:
        session.conf.set("spark.sql.shuffle.partitions", chosen_partitions)
        num_splits = 6 * chosen_partitions
    records = [
        make_booking(
            f"TRD-{n}",
            trade_repository_ref=None,
            received_at=START + timedelta(minutes=n),
        )
        for n in range(500 * num_splits)
    ]
    path = write_parquet(tmp_path / "raw_transactions.parquet", records, BOOKINGS)
    bytes_per_partition = Location(session, path).size() // num_splits + 1
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_PARTITION", bytes_per_partition)
    partition_row_counts = []

    def record_partition_row_counts(df):
        if "last_heard" in df.columns:
            partition_row_counts.extend(
                to_multiset(df.select(F.spark_partition_id())).values()
            )

    with spy_on_writes(record_partition_row_counts):
        alerts_df = streams.streamed_deadline_alerts(session, str(tmp_path))
    assert sum(partition_row_counts) == len(records) and max(partition_row_counts) < 750
    assert to_multiset(alerts_df, "outcome") == {"MISSING": len(records) - 24 * 60 - 1}


@pytest.mark.parametrize(("strangers", "bytes_per_trade"), [(20, 30), (2000, 500)])
def test_screening_shuffles_bookings_only_with_many_unknown_counterparties(
    session, tmp_path, many_limits, strangers, bytes_per_trade
):
    unknown_ids = [
        None,
        "",
        " CP1",
        "cp1",
        *(f"XX{n * 7919}" for n in range(strangers)),
    ]
    counterparty_ids = unknown_ids + [
        f"CP{n % 50}" for n in range(TRADE_COUNT - len(unknown_ids))
    ]
    records = [
        make_booking(f"TRD-{n}", counterparty_id=counterparty_id)
        for n, counterparty_id in enumerate(counterparty_ids)
    ]
    write_parquet(tmp_path / "raw_transactions.parquet", records, BOOKINGS)
    with assert_shuffle_at_most(bytes_per_trade):
        failures_df = streams.streamed_failures(session, str(tmp_path))
    expected = [("V1", "TRD-0"), *(("V3", f"TRD-{n}") for n in range(len(unknown_ids)))]
    assert to_multiset(failures_df, "rule_id", "trade_id") == to_multiset(expected)


def test_reading_exports_shuffles_only_trades_of_infrequent_counterparties(
    session, tmp_path, many_limits, banks
):
    trades_df = exported_star_schema(session, str(tmp_path))
    assert measure_shuffle_bytes(trades_df) < 50 * TRADE_COUNT
    names_by_id = dict(
        many_limits.select("counterparty_id", "counterparty_name").collect()
    )
    expected = [
        (trade_id, names_by_id.get(counterparty_id))
        for trade_id, counterparty_id in banks.items()
    ]
    assert to_multiset(trades_df, "trade_id", "counterparty_name") == to_multiset(
        expected
    )


def test_hot_keys_beyond_broadcast_limit_are_salted(session, many_limits):
    session.conf.set(MAX_ROWS_PER_KEY, "2")
    df = session.range(TRADE_COUNT).selectExpr(
        "id", "'CP' || nullif(id % 1100, 7) AS counterparty_id"
    )
    lookup_tables = {"counterparty_id": many_limits}
    joined_df = lookup_each_partial_broadcast(df, lookup_tables)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert to_multiset(joined_df) == to_multiset(lookup_each(df, lookup_tables))


def test_limit_monitor_computes_batch_counts_and_exposures_once(session, tmp_path):
    first_batch = [make_booking(f"TRD-{n}") for n in range(200)] + [make_booking(None)]
    second_batch = [make_booking(f"TRD-{n}") for n in range(190, 300)] + [
        make_booking(" TRD-299")
    ]
    second_batch += [
        make_rebooking(trade_id, status="SETTLED")
        for trade_id in ("TRD-0 ", "TRD-250", None)
    ]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")

    def ingest_batch(filename, records):
        write_parquet(landing_dir / filename, records, BOOKINGS)
        stream = runner.read_folder_stream(session, str(landing_dir), BOOKINGS)
        live_book.start_limit_monitor(
            stream, limits(session), output_dir
        ).awaitTermination()

    ingest_batch("first.parquet", first_batch)
    plans = []
    with spy_on_writes(
        lambda df: plans.append(str(df._jdf.queryExecution().analyzed()))
    ):
        ingest_batch("second.parquet", second_batch)
    assert sum("received_at#" in plan for plan in plans) == 2
    assert sum("sign#" in plan for plan in plans) == 1
    store = TableStore(session, output_dir)
    assert to_multiset(store.read(live_book.EXPOSURES), "active_trades") == to_multiset(
        [298]
    )
    expected_df = clean(session.read.parquet(str(landing_dir)))
    assert to_multiset(trade_book.current_trades(store), *TRADE_COLUMNS) == to_multiset(
        expected_df
    )


def test_surrogate_key_lookup_shuffles_only_trades_of_infrequent_counterparties(
    session, tmp_path, store, many_limits, banks
):
    feed_df = session.read.parquet(str(tmp_path / "raw_transactions.parquet"))
    warehouse.store_dimensions(store, feed_df, many_limits)
    with assert_shuffle_at_most(275):
        warehouse.publish_star(store, START)
    dim_counterparty_df = store.read(star.DIM_COUNTERPARTY).select(
        "counterparty_id", "counterparty_key"
    )
    surrogate_keys = dict(dim_counterparty_df.collect())
    expected = [
        (trade_id, surrogate_keys.get(counterparty_id, star.NO_MATCH))
        for trade_id, counterparty_id in banks.items()
    ]
    assert to_multiset(
        store.read(star.FACT), "trade_id", "counterparty_key"
    ) == to_multiset(expected)
