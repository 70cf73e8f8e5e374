"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
AMOUNT = DecimalType(20, 2)
TOTAL = DecimalType(38, 2)
RATE = DecimalType(12, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema so that malformed values are preserved."""
    return build_schema(**dict.fromkeys(columns, TEXT))


TRADE_COLUMNS = (
    "trade_id",
    "trade_date",
    "value_date",
    "maturity_date",
    "instrument_type",
    "base_currency",
    "quote_currency",
    "notional_amount",
    "notional_currency",
    "counterparty_id",
    "buy_sell",
    "status",
    "trade_repository_ref",
    "clearing_eligible",
    "booking_timestamp",
    "source_system",
)
DATE_COLUMNS = ("trade_date", "value_date", "maturity_date")
CURRENCY_COLUMNS = ("base_currency", "quote_currency", "notional_currency")

BOOKINGS = build_schema(
    **dict.fromkeys(TRADE_COLUMNS, TEXT), received_at=TimestampNTZType()
)

LIMITS = build_schema(
    counterparty_id=TEXT,
    counterparty_name=TEXT,
    country=TEXT,
    credit_limit_eur=AMOUNT,
    credit_rating=TEXT,
    approved_date=DateType(),
)

POSITIONS = build_schema(
    counterparty_id=TEXT,
    currency=TEXT,
    net_notional_eur=AMOUNT,
    active_trade_count=LongType(),
    report_date=DateType(),
)

DELIVERED_FILES = build_schema(
    file_id=LongType(),
    feed=TEXT,
    file_name=TEXT,
    received_at=TimestampNTZType(),
    content=TEXT,
)

FX_RATES = build_schema(currency=TEXT, rate_date=DateType(), eur_rate=RATE)

LIMIT_UPDATES = build_schema(
    update_id=LongType(),
    **{field.name: field.dataType for field in LIMITS},
    is_revoked=BooleanType(),
    received_at=TimestampNTZType(),
)

OWNERSHIP = build_schema(entity_id=TEXT, parent_id=TEXT)

SPOT_CHECKS = build_schema(
    check_id=LongType(),
    trade_id=TEXT,
    checked_at=TimestampNTZType(),
    is_error=BooleanType(),
)

_KEY_TYPE = LongType()

STAR_SCHEMAS = {
    "DIM_COUNTERPARTY": StructType(
        [StructField("counterparty_key", _KEY_TYPE), *LIMITS]
    ),
    "DIM_INSTRUMENT": build_schema(
        instrument_key=_KEY_TYPE,
        instrument_type=TEXT,
        instrument_class=TEXT,
        is_derivative=BooleanType(),
        clearing_eligible=BooleanType(),
    ),
    "DIM_DATE": build_schema(
        date_key=_KEY_TYPE,
        full_date=DateType(),
        year=IntegerType(),
        quarter=IntegerType(),
        month=IntegerType(),
        month_name=TEXT,
        week=IntegerType(),
        day_of_week=TEXT,
        is_business_day=BooleanType(),
    ),
    "DIM_CURRENCY": build_schema(
        currency_key=_KEY_TYPE, currency_code=TEXT, currency_name=TEXT, region=TEXT
    ),
    "FACT_TRANSACTIONS": build_schema(
        transaction_key=_KEY_TYPE,
        trade_id=TEXT,
        trade_date_key=_KEY_TYPE,
        value_date_key=_KEY_TYPE,
        counterparty_key=_KEY_TYPE,
        instrument_key=_KEY_TYPE,
        currency_key=_KEY_TYPE,
        notional_amount=TEXT,
        notional_amount_eur=AMOUNT,
        buy_sell=TEXT,
        status=TEXT,
        trade_repository_ref=TEXT,
        clearing_eligible=BooleanType(),
        load_timestamp=TimestampNTZType(),
    ),
}
