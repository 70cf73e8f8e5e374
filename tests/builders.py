"""Test data builders and helpers. All trades, banks and references are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradevet import schemas
from tradevet.sources.files import Location


def make_booking(trade_id="TRD-1", **changes):
    """Build a booking that passes all validation rules, then apply ``changes`` as overrides."""
    return {
        "trade_id": trade_id,
        "trade_date": "2026-03-02",
        "value_date": "2026-03-04",
        "maturity_date": "2026-09-04",
        "instrument_type": "FX_FORWARD",
        "base_currency": "EUR",
        "quote_currency": "USD",
        "notional_amount": "100.00",
        "notional_currency": "EUR",
        "counterparty_id": "CP1",
        "buy_sell": "BUY",
        "status": "ACTIVE",
        "trade_repository_ref": "TR-1",
        "clearing_eligible": "TRUE",
        "booking_timestamp": "2026-03-02T10:00:00",
        "source_system": "DESK",
        "received_at": datetime(2026, 3, 2, 11),
        **changes,
    }


def make_rebooking(trade_id="TRD-1", **changes):
    """Build a booking that is booked and received one day after the default booking."""
    next_day = {
        "booking_timestamp": "2026-03-03T10:00:00",
        "received_at": datetime(2026, 3, 3, 11),
    }
    return make_booking(trade_id, **{**next_day, **changes})


def limit(counterparty_id="CP1", amount=1000, **changes):
    return {
        "counterparty_id": counterparty_id,
        "counterparty_name": f"Bank {counterparty_id}",
        "country": "Norland",
        "credit_limit_eur": None if amount is None else Decimal(amount),
        "credit_rating": "A",
        "approved_date": date(2026, 1, 1),
        **changes,
    }


def update(update_id, counterparty_id="CP1", amount=1000, **changes):
    metadata = {
        "update_id": update_id,
        "is_revoked": False,
        "received_at": datetime(2026, 3, 1),
    }
    return limit(counterparty_id, amount, **{**metadata, **changes})


def make_position(counterparty_id="CP1", amount=100, trades=1, **changes):
    return {
        "counterparty_id": counterparty_id,
        "currency": "EUR",
        "net_notional_eur": None if amount is None else Decimal(amount),
        "active_trade_count": trades,
        "report_date": date(2026, 6, 30),
        **changes,
    }


def make_delivered_file(file_id, content, feed="trades", **changes):
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": f"{feed}_{file_id}.csv",
        "received_at": datetime(2026, 3, 2),
        "content": content,
        **changes,
    }


def _to_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema):
    """Create a DataFrame from dicts and a StructType, or from tuples and a DDL schema string."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
        records = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def bookings(spark, *records):
    return make_df(spark, records, schemas.BOOKINGS)


def limits(spark, *records):
    return make_df(spark, records or [limit()], schemas.LIMITS)


def write_parquet(path, records, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, schema), path)
    return str(path)


def to_multiset(rows, *columns):
    """Convert a DataFrame or list to a Counter of row tuples, or of scalars for a single column."""
    if not isinstance(rows, list):
        rows = (rows.select(*columns) if columns else rows).collect()
        rows = [row[0] if len(row) == 1 else tuple(row) for row in rows]
    return Counter(rows)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_before_commit():
    """Simulate a crash after the block's work but before its commit, and assert that it occurs."""
    with mock.patch.object(
        Location, "write_json", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        yield


@contextmanager
def spy_on_writes(inspect):
    """Call ``inspect`` on every DataFrame before it is written to storage."""
    original_write = DataFrame.write.fget

    def write_spy(rows):
        inspect(rows)
        return original_write(rows)

    with mock.patch.object(DataFrame, "write", property(write_spy)):
        yield
