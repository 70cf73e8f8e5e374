"""Tests for streaming behaviour across micro-batches: crash replay, timers and buffered rows."""

import os
import time
from datetime import datetime, timedelta
from functools import partial

import pytest

from tests.builders import (
    to_multiset,
    make_booking,
    limit,
    limits,
    make_rebooking,
    update,
    write_parquet,
)
from tradevet.errors import StoreError
from tradevet.plans.trade_book import current_trades
from tradevet.schemas import BOOKINGS, LIMIT_UPDATES
from tradevet.sources.store import TableStore
from tradevet.streaming import (
    bursts,
    deadlines,
    limit_alerts,
    live_book,
    runner,
    screening,
)
from tradevet.streaming.runner import read_folder_stream

START = datetime(2026, 3, 7, 12)


def hours_after_start(hours):
    return START + timedelta(hours=hours)


class RestartingStreamJob:
    """Test harness that restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, spark, folder, start, schemas=(BOOKINGS,)):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.schemas = schemas
        self.deliveries = 0

    def run(self, *feeds):
        self.deliveries += 1
        for index, (records, schema) in enumerate(zip(feeds, self.schemas)):
            write_parquet(
                self.folder / f"in{index}" / f"{self.deliveries}.parquet",
                records,
                schema,
            )
        streams = [
            read_folder_stream(self.spark, str(self.folder / f"in{index}"), schema)
            for index, schema in enumerate(self.schemas)
        ]
        self.start(*streams, output=str(self.folder / "out")).awaitTermination()
        return TableStore(self.spark, str(self.folder / "out"))

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between the store and checkpoint commits."""
        commits_dir = self.folder / "out" / "checkpoint" / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return self.run()


@pytest.fixture
def job(cluster_like, tmp_path):
    return partial(RestartingStreamJob, cluster_like, tmp_path)


def test_batch_replay_is_idempotent(job, cluster_like):
    screening_job = job(partial(screening.start_screening, limits=limits(cluster_like)))
    screening_job.run([make_booking("good"), make_booking("bad", counterparty_id=None)])
    store = screening_job.repeat_last_batch()
    assert to_multiset(store.read(screening.EXCEPTIONS), "rule_id") == to_multiset(
        ["V1", "V3"]
    )
    assert to_multiset(store.read(screening.ACCEPTED), "trade_id") == to_multiset(
        ["good"]
    )


def test_existing_store_without_checkpoint_is_rejected(job, cluster_like, tmp_path):
    with TableStore(cluster_like, str(tmp_path / "out")).commit(batch_id=0):
        pass
    with pytest.raises(StoreError, match="lost its checkpoint"):
        job(live_book.start_trade_book).run([make_booking()])


def test_late_bookings_are_routed_to_separate_table(job, cluster_like):
    cutoff = datetime(2026, 3, 6)
    records = [
        make_booking("in time", received_at=cutoff - timedelta.resolution),
        make_booking("late", received_at=cutoff),
    ]
    store = job(
        partial(screening.start_daily_quality, limits=limits(cluster_like))
    ).run(records)
    assert to_multiset(store.read(screening.LATE_BOOKINGS), "trade_id") == to_multiset(
        ["late"]
    )
    assert to_multiset(
        store.read(screening.DAILY_QUALITY), "on_time", "late"
    ) == to_multiset([(1, 1)])


def test_rebooking_moves_exposure_to_new_counterparty(job, cluster_like):
    monitor_job = job(
        partial(
            live_book.start_limit_monitor, limits=limits(cluster_like, limit(amount=60))
        )
    )

    def read_exposures(store):
        return to_multiset(store.read(live_book.EXPOSURES))

    assert read_exposures(monitor_job.run([make_booking()])) == to_multiset(
        [("CP1", 1, 100, 60, 40)]
    )
    monitor_job.run(
        [make_rebooking(counterparty_id="CP2"), make_booking(notional_amount="5")]
    )
    assert read_exposures(monitor_job.repeat_last_batch()) == to_multiset(
        [("CP2", 1, 100, None, None)]
    )


def test_burst_stays_open_across_restarts_and_is_written_once(job):
    burst_job = job(bursts.start_burst_detection)
    burst_job.run(
        [
            make_booking(received_at=hours_after_start(0)),
            make_booking("other", received_at=hours_after_start(24)),
        ]
    )
    store = burst_job.run([make_booking(received_at=hours_after_start(24))])
    expected = to_multiset([("TRD-1", hours_after_start(0), hours_after_start(24), 2)])
    assert (
        to_multiset(bursts.read_open_bursts(store)) == expected
        and store.read(bursts.CLOSED_BURSTS).isEmpty()
    )
    burst_job.run(
        [
            make_booking(received_at=hours_after_start(48) + timedelta.resolution),
            make_booking("other", received_at=hours_after_start(60)),
        ]
    )
    store = burst_job.repeat_last_batch()
    assert (
        to_multiset(store.read(bursts.CLOSED_BURSTS))
        == to_multiset(bursts.read_all_bursts(store))
        == expected
    )


def test_booking_behind_high_water_mark_is_flagged_out_of_order(job):
    burst_job = job(bursts.start_burst_detection)
    burst_job.run(
        [
            make_booking(received_at=hours_after_start(100)),
            make_booking(received_at=hours_after_start(0)),
        ]
    )
    store = burst_job.run(
        [
            make_booking(received_at=hours_after_start(1)),
            make_booking(received_at=hours_after_start(100)),
        ]
    )
    assert to_multiset(store.read(bursts.OUT_OF_ORDER)) == to_multiset(
        [("TRD-1", hours_after_start(1))]
    )
    assert to_multiset(bursts.read_all_bursts(store)) == to_multiset(
        [("TRD-1", hours_after_start(100), hours_after_start(100), 2)]
    )


@pytest.mark.parametrize("waves", [1, 3, 10])
def test_bursts_are_independent_of_batch_size(
    cluster_like, tmp_path, monkeypatch, waves
):
    hours_by_trade = {
        "A": [0, 24, 48, 73, 73, 200],
        "B": range(0, 200, 10),
        "C": [5, 30],
    }
    records = [
        make_booking(trade_id, received_at=hours_after_start(h))
        for trade_id, hours in hours_by_trade.items()
        for h in hours
    ]
    path = tmp_path / "history.parquet"
    history_df = cluster_like.read.parquet(write_parquet(path, records, BOOKINGS))
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", path.stat().st_size // waves + 1)
    store = runner.backfill(bursts.start_burst_detection, history_df, min_waves=1)
    assert (
        store.progress["batch_id"] >= waves - 1
        and store.read(bursts.OUT_OF_ORDER).isEmpty()
    )
    expected = [
        ("A", hours_after_start(0), hours_after_start(48), 3),
        ("A", hours_after_start(73), hours_after_start(73), 2),
        ("B", hours_after_start(0), hours_after_start(190), 20),
    ]
    assert to_multiset(bursts.read_all_bursts(store)) == to_multiset(expected)


def test_file_with_old_modification_time_is_ingested(job, tmp_path):
    book_job = job(live_book.start_trade_book)
    book_job.run([make_booking("fresh")])
    late_path = write_parquet(
        tmp_path / "in0" / "late.parquet", [make_booking("late")], BOOKINGS
    )
    os.utime(late_path, (time.time() - 30 * 86_400,) * 2)
    assert to_multiset(current_trades(book_job.run()), "trade_id") == to_multiset(
        ["fresh", "late"]
    )


def test_deadline_expires_without_new_events_for_trade(job):
    deadline_job = job(deadlines.start_deadline_alerts)

    def run_and_read_alerts(*records):
        return to_multiset(
            deadline_job.run(records).read(deadlines.ALERTS), "outcome", "reported_at"
        )

    unreported_booking = make_booking(
        trade_repository_ref=None, received_at=hours_after_start(0)
    )
    assert not run_and_read_alerts(
        unreported_booking, make_booking("other", received_at=hours_after_start(24))
    )
    deadline_job.repeat_last_batch()
    assert run_and_read_alerts(
        make_booking(None, received_at=hours_after_start(25))
    ) == to_multiset([("MISSING", None)])
    assert run_and_read_alerts(
        make_booking(status="SETTLED", received_at=hours_after_start(30))
    ) == to_multiset([("LATE", hours_after_start(30))])


def test_events_are_buffered_until_both_streams_pass_their_timestamp(spark, tmp_path):
    limits_df = limits(spark, limit(amount=50))
    start_query = partial(limit_alerts.start_limit_alerts, limits=limits_df)
    alerts_job = RestartingStreamJob(
        spark, tmp_path, start_query, (BOOKINGS, LIMIT_UPDATES)
    )
    alerts_job.run(
        [
            make_booking(received_at=hours_after_start(0)),
            make_booking("TRD-2", received_at=hours_after_start(1)),
        ],
        [],
    )
    limit_increases = [
        update(1, amount=150, received_at=hours_after_start(0)),
        update(2, amount=200, received_at=hours_after_start(2)),
    ]
    assert alerts_job.run([], limit_increases).read(limit_alerts.ALERTS).isEmpty()
    store = alerts_job.run([make_booking(received_at=hours_after_start(2))], [])
    breach = ("CP1", hours_after_start(1), "BREACH", 200, 150)
    cleared = ("CP1", hours_after_start(2), "CLEARED", 200, 200)
    assert to_multiset(store.read(limit_alerts.ALERTS)) == to_multiset([breach])
    limit_alerts.flush_buffered_events(store, limits_df)
    assert to_multiset(
        alerts_job.repeat_last_batch().read(limit_alerts.ALERTS)
    ) == to_multiset([breach, cleared])


def test_idle_stream_delays_alerts_by_at_most_max_lag(spark, tmp_path):
    limits_df = limits(spark, limit(amount=50))
    start_query = partial(
        limit_alerts.start_limit_alerts, limits=limits_df, max_lag=timedelta(hours=1)
    )
    alerts_job = RestartingStreamJob(
        spark, tmp_path, start_query, (BOOKINGS, LIMIT_UPDATES)
    )
    store = alerts_job.run(
        [
            make_booking(received_at=hours_after_start(0)),
            make_booking(received_at=hours_after_start(5)),
        ],
        [],
    )
    assert to_multiset(store.read(limit_alerts.ALERTS), "alert") == to_multiset(
        ["BREACH"]
    )
    store = alerts_job.run(
        [make_booking(received_at=hours_after_start(9))],
        [update(1, received_at=hours_after_start(0))],
    )
    expected = [(hours_after_start(0), "BREACH"), (hours_after_start(4), "CLEARED")]
    assert to_multiset(
        store.read(limit_alerts.ALERTS), "alert_at", "alert"
    ) == to_multiset(expected)
