"""Reference data for the trade feed and default thresholds for the validation rules."""

from dataclasses import dataclass
from decimal import Decimal

# Maps each permitted instrument to its asset class, in warehouse surrogate key order.
INSTRUMENT_CLASSES = {
    "FX_FORWARD": "FX",
    "INTEREST_RATE_SWAP": "RATES",
    "CASH_DEPOSIT": "MONEY_MARKET",
    "COMMODITY_FORWARD": "COMMODITY",
}
PERMITTED_INSTRUMENTS = tuple(INSTRUMENT_CLASSES)

# Instruments that must mature after settlement and are eligible for central clearing.
DERIVATIVES = ("FX_FORWARD", "INTEREST_RATE_SWAP", "COMMODITY_FORWARD")

# Booking fields required for risk and regulatory reporting.
MANDATORY_COLUMNS = (
    "trade_id",
    "trade_date",
    "counterparty_id",
    "notional_amount",
    "instrument_type",
)

# Allowed values from the data dictionary.
DIRECTIONS = ("BUY", "SELL")
STATUSES = ("ACTIVE", "SETTLED", "PENDING", "CANCELLED")

# Reporting region by currency; unlisted codes use the default region.
CURRENCY_REGIONS = {
    "EUR": "Europe",
    "GBP": "Europe",
    "CHF": "Europe",
    "USD": "North America",
}
DEFAULT_REGION = "Asia"

# Credit ratings from best to worst.
RATING_SCALE = (
    "AAA",
    "AA+",
    "AA",
    "AA-",
    "A+",
    "A",
    "A-",
    "BBB+",
    "BBB",
    "BBB-",
    "BB+",
    "BB",
    "B",
)

# Placeholders that source systems write for missing CSV values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")


@dataclass(frozen=True)
class Thresholds:
    """Validation rule thresholds set by risk management."""

    tolerance: Decimal = Decimal("0.0001")
    large_trade: Decimal = Decimal(100_000_000)
    clearing: Decimal = Decimal(50_000_000)
    pending_days: int = 30
