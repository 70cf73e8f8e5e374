"""Compare sketch-based approximate aggregates with exact results."""

import bisect
import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import to_multiset, make_booking, bookings
from tests.odd_tables import write_tables
from tradevet.operators.notionals import QUANTILES
from tradevet.plans import volume_monitor
from tradevet.queries.monitoring import monthly_volumes, notional_quantiles


def test_distinct_counts_are_within_five_percent(spark, medium_tables):
    rows_by_month = defaultdict(list)
    for row in pq.read_table(f"{medium_tables}/raw_transactions.parquet").to_pylist():
        rows_by_month[row["received_at"].date().replace(day=1)].append(row)
    estimates = sorted(monthly_volumes(spark, medium_tables).collect())
    assert [row[:2] for row in estimates] == [
        (month, len(rows_by_month[month])) for month in sorted(rows_by_month)
    ]
    for metric, column in (
        ("trades", "trade_id"),
        ("counterparties", "counterparty_id"),
    ):
        seen_ids = set()
        for estimate in estimates:
            raw_ids = {
                row[column] for row in rows_by_month[estimate.received_month]
            } - {None}
            ids = {raw_id.strip() for raw_id in raw_ids} - {"nan"}
            seen_ids |= ids
            assert estimate[metric] == pytest.approx(len(ids), rel=0.05, abs=2)
            assert estimate[f"{metric}_to_date"] == pytest.approx(
                len(seen_ids), rel=0.05, abs=2
            )


def test_sketch_updates_are_idempotent_per_delivery(spark, store):
    april_booking = make_booking(
        None, counterparty_id=None, received_at=datetime(2026, 4, 1)
    )
    second_delivery_df = bookings(
        spark, make_booking(" A "), make_booking(""), april_booking
    )
    volume_monitor.update_sketches(store, bookings(spark, make_booking("A")), "first")
    assert volume_monitor.update_sketches(store, second_delivery_df, "second")
    assert not volume_monitor.update_sketches(store, second_delivery_df, "second")
    volumes_df = volume_monitor.monthly_volumes(store)
    assert to_multiset(
        volumes_df, "bookings", "trades", "trades_to_date"
    ) == to_multiset([(3, 2, 2), (1, 0, 2)])


def test_quantiles_are_input_values_within_rank_error(spark, tmp_path):
    rng = random.Random(11)
    amounts_by_currency = {
        "EUR": sorted(Decimal(rng.randrange(1, 10**10)) / 100 for _ in range(25_000)),
        "USD": [Decimal("123456789012345678.91") + 1000 * step for step in range(7)],
        "CHF": [10**17 + Decimal(cents) / 100 for cents in range(100)],
        "GBP": [10**17 + Decimal(cents) / 100 for cents in range(0, 6000, 7)],
        None: [Decimal("0.01")],
    }
    records = [
        make_booking(
            f"{currency}-{i}", notional_currency=currency, notional_amount=str(amount)
        )
        for currency, amounts in amounts_by_currency.items()
        for i, amount in enumerate([*amounts, 0, -5, "unknown"])
    ]
    rows = notional_quantiles(
        spark, write_tables(tmp_path, {"raw_transactions": records})
    ).collect()
    assert {row.notional_currency: row.trades for row in rows} == {
        currency: len(amounts) for currency, amounts in amounts_by_currency.items()
    }
    for row in rows:
        amounts = amounts_by_currency[row.notional_currency]
        for name, probability in QUANTILES.items():
            rank = bisect.bisect_right(amounts, row[name])
            assert amounts[rank - 1] == row[name]
            assert abs(rank - probability * len(amounts)) <= 0.001 * len(amounts) + 1
