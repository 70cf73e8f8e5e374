"""Generate edge-case data for the standard tables while respecting their key constraints.

All values are synthetic and deliberately corrupted. Low cardinality makes ties, duplicates and
boundary values common. The data is also skewed: a third of the bookings share one trade ID.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import make_booking, limit, make_position, update, write_parquet
from tradevet.domain import PERMITTED_INSTRUMENTS
from tradevet.schemas import TRADE_COLUMNS
from tradevet.sources.tables import TABLE_SCHEMAS

COUNTERPARTY_IDS = [
    "CP1",
    "CP1",
    "CP1",
    "CP2",
    "CP3",
    "CP11",
    "CP12",
    "CP5",
    "CP6",
    "CP7",
]
UNKNOWN_COUNTERPARTY_IDS = ["cp1", "CP", "CP111", "CP9", "XX42", "CP1 1"]
CURRENCIES = ["EUR", "EUR", "EUR", "EUR", "USD", "GBP", "JPY", "eur"]
DATES = [
    "2025-12-29",
    "2026-02-28",
    "2026-03-08",
    "2026-05-31",
    "2026-06-30",
    "2026-07-30",
]
EDGE_CASE_DATES = [
    "2026-02-30",
    "1900-01-01",
    "2099-12-31",
    "0000-01-01",
    "2026-3-8",
    "08/03/2026",
]
AMOUNTS = [
    "100",
    "100.00",
    "1e2",
    "250.005",
    "-100",
    "0",
    "-0.0",
    "0.004",
    "4.99",
    "2000.01",
]
EDGE_CASE_AMOUNTS = [
    "50000000",
    "50000000.01",
    "100000000.01",
    "1,000",
    "9" * 18,
    "-" + "9" * 19,
    ".5",
]
NULL_LIKE_VALUES = [None, None, "", " ", "nan", " nan ", "N/A", "NULL"]
NULL_LIKE_VALUES += ['a,"b"\r\nc', "\U0001f4b6", "\uff5a", "x\\"]
PADDING = [" ", "\t", "\n", "\r\n", "\xa0", "\u3000"]
# The first timestamp falls in the spring DST gap in America/Los_Angeles.
BASE_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 31, 22),
    datetime(2026, 5, 28),
]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 2, 4, 24, 48, 96)]
ONE_MICROSECOND = timedelta(microseconds=1)


def _random_timestamp(rng):
    return (
        rng.choice(BASE_TIMESTAMPS)
        + rng.choice(TIME_OFFSETS)
        + rng.choice([0, 0, 1]) * ONE_MICROSECOND
    )


def _random_booking(rng):
    trade_number = 7 if rng.random() < 1 / 3 else rng.randrange(400)
    record = make_booking(
        f"TRD-{trade_number:03d}",
        booking_timestamp=_random_timestamp(rng).isoformat(rng.choice("TT ")),
        received_at=_random_timestamp(rng),
        status=rng.choice(
            ["ACTIVE"] * 5 + ["SETTLED", "PENDING", "CANCELLED", "active"]
        ),
        trade_repository_ref=rng.choice([None, "TBD", f"TR-{rng.randrange(60)}"]),
        clearing_eligible=rng.choice(["TRUE", "false", "Y"]),
        source_system=rng.choice(["DESK", "DESK", "MANUAL"]),
        notional_amount=rng.choice(
            AMOUNTS if rng.random() < 0.9 else EDGE_CASE_AMOUNTS
        ),
    )
    if rng.random() < 0.7:
        for column in ("trade_date", "value_date", "maturity_date"):
            record[column] = rng.choice(
                DATES if rng.random() < 0.93 else EDGE_CASE_DATES
            )
        for column in ("base_currency", "quote_currency", "notional_currency"):
            record[column] = rng.choice(CURRENCIES)
        record["instrument_type"] = rng.choice([*PERMITTED_INSTRUMENTS * 2, "BOND"])
        record["counterparty_id"] = rng.choice(
            COUNTERPARTY_IDS * 2 + UNKNOWN_COUNTERPARTY_IDS
        )
        record["buy_sell"] = rng.choice(["BUY", "SELL", "sell"])
    for column in TRADE_COLUMNS:
        random_value = rng.random()
        if random_value < 0.03:
            record[column] = rng.choice(NULL_LIKE_VALUES)
        elif random_value < 0.06 and record[column]:
            record[column] = (
                rng.choice(["", *PADDING]) + record[column] + rng.choice(PADDING)
            )
    return record


def _random_limit_terms(rng):
    return {
        "amount": rng.choice([None, -50, 0, 100, 200, 500, 2000, 5000]),
        "counterparty_name": rng.choice(
            [*NULL_LIKE_VALUES, " Padded Bank ", "Bank, Ltd."]
        ),
        "country": rng.choice([None, "Norland", "NORLAND"]),
        "credit_rating": rng.choice([None, "AAA", "A", "BB", "B", "junk"]),
        "approved_date": rng.choice(
            [None, date(2025, 6, 29), *map(date.fromisoformat, DATES)]
        ),
    }


def generate_edge_case_records(seed):
    """Return randomly generated edge-case records, keyed by table name."""
    rng = random.Random(seed)
    bookings = [_random_booking(rng) for _ in range(700)]
    updates = [
        update(
            update_id,
            rng.choice(COUNTERPARTY_IDS + UNKNOWN_COUNTERPARTY_IDS),
            is_revoked=rng.random() < 0.2,
            received_at=_random_timestamp(rng),
            **_random_limit_terms(rng),
        )
        for update_id in range(50)
    ]
    positions = [
        make_position(
            rng.choice([*COUNTERPARTY_IDS, None, " CP1"]),
            rng.choice([None, -100, 0, 100, 200]),
            rng.choice([None, -1, 1, 1, 2]),
            currency=rng.choice([*CURRENCIES, None]),
            report_date=rng.choice(
                [None, date(2026, 3, 31), *map(date.fromisoformat, DATES[1:5])]
            ),
        )
        for _ in range(120)
    ]
    rates = [
        {
            "currency": rng.choice(["USD", "USD", "GBP", "EUR"]),
            "rate_date": date.fromisoformat(rng.choice(DATES[1:5])),
            "eur_rate": rng.choice(
                [None, Decimal(0), Decimal("0.900050"), Decimal("1.15")]
            ),
        }
        for _ in range(20)
    ]
    parent_by_entity = {
        "CP1": "HC1",
        "HC1": "HC3",
        "HC3": "HC2",
        "HC2": "HC3",
        "CP2": "CP1",
        "CP3": "CP3",
    }
    parent_by_entity |= {"CP11": None, "CP12": "CP11", "CP5": "HC9"}
    return {
        "raw_transactions": bookings + rng.sample(bookings, 60),
        "counterparty_limits": [
            limit(counterparty_id, **_random_limit_terms(rng))
            for counterparty_id in sorted({*COUNTERPARTY_IDS, "", "NA"})
        ],
        "position_summary": positions + positions[:10],
        "fx_rates": rates,
        "limit_updates": updates + updates[:5],
        "counterparty_parents": [
            {"entity_id": e, "parent_id": p} for e, p in parent_by_entity.items()
        ],
    }


def write_tables(output_dir, records_by_table):
    """Write all standard tables as Parquet; tables without records are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            f"{output_dir}/{name}.parquet", records_by_table.get(name, []), schema
        )
    return str(output_dir)
