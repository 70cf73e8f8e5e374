"""The fifteen built-in validation rules and the standard rule suites."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import MANDATORY_COLUMNS, PERMITTED_INSTRUMENTS, Thresholds
from tradevet.errors import InvalidRuleError
from tradevet.functions.logic import null_to_false
from tradevet.functions.parsing import as_amount, as_date, as_flag, strip_whitespace
from tradevet.operators import checks, exposure, profiling, reconciliation
from tradevet.operators.ordering import first_per_key
from tradevet.rules.rule import Rule
from tradevet.schemas import DATE_COLUMNS
from tradevet.sources.feeds import Feeds

COMPLETENESS = "COMPLETENESS"
FINANCIAL_LOGIC = "FINANCIAL_LOGIC"
RECONCILIATION = "RECONCILIATION"
LIMIT_MONITORING = "LIMIT_MONITORING"
REGULATORY = "REGULATORY"
CATEGORIES = (
    COMPLETENESS,
    FINANCIAL_LOGIC,
    RECONCILIATION,
    LIMIT_MONITORING,
    REGULATORY,
)

_EXPOSURE_COLUMNS = ("counterparty_id", "notional_amount", "status")


def _require_table(df: DataFrame | None, feed_name: str) -> DataFrame:
    if df is None:
        raise InvalidRuleError(
            f"a rule needs the {feed_name} feed, which was not given"
        )
    return df


def _join_limits(trades: DataFrame, feeds: Feeds) -> DataFrame:
    return checks.with_listed_flag(trades, _require_table(feeds.limits, "limits"))


def _compute_exposures(feeds: Feeds) -> DataFrame:
    return exposure.exposure_against_limits(
        feeds.trades, _require_table(feeds.limits, "limits")
    )


def _reconcile_counterparties(feeds: Feeds) -> DataFrame:
    return reconciliation.reconcile_by_counterparty(
        feeds.trades, _require_table(feeds.positions, "positions")
    )


def _reconcile_totals(feeds: Feeds) -> DataFrame:
    return reconciliation.reconcile_totals(
        feeds.trades, _require_table(feeds.positions, "positions")
    )


def _count_bookings_per_id(feeds: Feeds) -> DataFrame:
    return profiling.count_bookings_per_id(feeds.trades)


class _DateOrderRule(Rule):
    """Rule that deduplicates failing bookings by trade ID, prioritising settlement date errors."""

    def failed(self) -> Column:
        # Wrap the ID in a struct so that count_distinct counts null IDs as one trade.
        return F.count_distinct(F.when(self.scope & self.fails, F.struct("trade_id")))

    def records(self, evidence: DataFrame, feeds: Feeds) -> DataFrame:
        has_settlement_error = null_to_false(checks.settles_before_trade_date())
        sort_order = [has_settlement_error.desc(), *map(F.asc_nulls_last, DATE_COLUMNS)]
        return first_per_key(evidence, ["trade_id"], sort_order)


class _DuplicateIdRule(Rule):
    """Rule that sums per-ID counts and only joins back to the bookings to list duplicates."""

    def population(self) -> Column:
        return F.zeroifnull(F.sum("occurrence_count"))

    def failed(self) -> Column:
        return F.zeroifnull(F.sum(F.when(self.fails, F.col("occurrence_count"))))

    def records(self, evidence: DataFrame, feeds: Feeds) -> DataFrame:
        return profiling.get_bookings_by_ids(feeds.trades, evidence)


def mandatory_fields(columns: Sequence[str] = MANDATORY_COLUMNS) -> Rule:
    """V1: Check that all mandatory fields are populated.

    Incomplete bookings cannot be used for risk or regulatory reporting.
    """
    return Rule(
        "V1",
        COMPLETENESS,
        "Every mandatory field has a value",
        requires=columns,
        fails=checks.has_null_mandatory_field(columns),
    )


def permitted_instrument(permitted: Sequence[str] = PERMITTED_INSTRUMENTS) -> Rule:
    """V2: Check that the instrument type is permitted.

    Other instrument types have no pricing model.
    """
    return Rule(
        "V2",
        COMPLETENESS,
        "The instrument is a permitted one",
        requires=("trade_id", "instrument_type"),
        fails=checks.has_unknown_instrument(permitted),
        evidence=(
            "trade_id",
            strip_whitespace("instrument_type").alias("instrument_type"),
        ),
    )


def known_counterparty() -> Rule:
    """V3: Check that the counterparty exists in the limits table.

    An unapproved counterparty has no credit limit to check trades against.
    """
    return Rule(
        "V3",
        COMPLETENESS,
        "The counterparty is in the limits table",
        requires=("trade_id", "counterparty_id"),
        marks=_join_limits,
        fails=checks.has_unlisted_counterparty(),
        evidence=("trade_id", "counterparty_id"),
    )


def date_order() -> Rule:
    """V4 and V5: Check that the trade, value and maturity dates are in order.

    Out-of-order dates cause settlement errors and incorrect risk figures.
    """
    return _DateOrderRule(
        "V4_V5",
        FINANCIAL_LOGIC,
        "A trade settles no earlier than it is dealt, and a derivative matures after it settles",
        requires=("trade_id", "instrument_type", *DATE_COLUMNS),
        fails=checks.settles_before_trade_date() | checks.matures_too_early(),
        evidence=("trade_id", *[as_date(name).alias(name) for name in DATE_COLUMNS]),
    )


def positive_notional() -> Rule:
    """V6: Check that the notional amount is positive.

    Zero or negative notionals distort aggregates.
    """
    return Rule(
        "V6",
        FINANCIAL_LOGIC,
        "The notional is above zero",
        requires=("trade_id", "notional_amount"),
        fails=checks.has_non_positive_notional(),
        evidence=("trade_id", "notional_amount"),
    )


def _difference(trade_col: str, position_col: str) -> Column:
    return (F.col(trade_col) - F.col(position_col)).alias("difference")


def exposure_reconciles(tolerance: Decimal = Thresholds.tolerance) -> Rule:
    """V7: Reconcile each counterparty's exposure with the risk system, within ``tolerance``.

    A break means that a trade was dropped or modified in the feed or the risk system.
    """
    exposure_cols = ("trade_exposure", "position_exposure")
    return Rule(
        "V7",
        RECONCILIATION,
        f"Each counterparty's exposure is within {tolerance:%} of the risk system's",
        requires=_EXPOSURE_COLUMNS,
        subject=_reconcile_counterparties,
        fails=reconciliation.has_exposure_break(tolerance),
        evidence=("counterparty_id", *exposure_cols, _difference(*exposure_cols)),
    )


def counts_reconcile() -> Rule:
    """V8: Reconcile each counterparty's active trade count with the risk system.

    Counts reveal missing trades even when the amounts happen to offset each other.
    """
    count_cols = ("trade_count", "position_count")
    return Rule(
        "V8",
        RECONCILIATION,
        "Each counterparty has as many active trades as the risk system counts",
        requires=_EXPOSURE_COLUMNS,
        subject=_reconcile_counterparties,
        fails=reconciliation.has_count_break(),
        evidence=("counterparty_id", *count_cols, _difference(*count_cols)),
    )


def total_reconciles(tolerance: Decimal = Thresholds.tolerance) -> Rule:
    """V9: Reconcile the total active notional with the risk system, within ``tolerance``.

    Both systems must agree on the size of the portfolio.
    """
    return Rule(
        "V9",
        RECONCILIATION,
        f"The total active notional is within {tolerance:%} of the risk system's",
        requires=("notional_amount", "status"),
        subject=_reconcile_totals,
        fails=reconciliation.has_exposure_break(tolerance),
        evidence=(
            F.col("trade_exposure").alias("trade_total"),
            F.col("position_exposure").alias("position_total"),
            _difference("trade_exposure", "position_exposure"),
        ),
    )


def within_credit_limit() -> Rule:
    """V10: Check that each counterparty's active exposure is within its credit limit.

    Exposure above the limit is unapproved default risk.
    """
    return Rule(
        "V10",
        LIMIT_MONITORING,
        "Each counterparty's active exposure stays within its credit limit",
        requires=_EXPOSURE_COLUMNS,
        subject=_compute_exposures,
        fails=exposure.is_in_breach(),
        evidence=exposure.BREACH_COLUMNS,
    )


def no_large_trades(threshold: Decimal = Thresholds.large_trade) -> Rule:
    """V11: Check that no trade's notional exceeds ``threshold``.

    Very large trades require review regardless of status.
    """
    amount = as_amount("notional_amount")
    return Rule(
        "V11",
        LIMIT_MONITORING,
        f"No single trade is larger than {threshold:,}",
        requires=("trade_id", "notional_amount"),
        fails=amount > threshold,
        evidence=("trade_id", amount.alias("notional_amount")),
    )


def no_stale_pending(as_of: date, max_days: int = Thresholds.pending_days) -> Rule:
    """V12: Check that no trade has been pending for more than ``max_days`` on ``as_of``.

    A stale pending trade may have failed to settle.
    """
    days_pending = F.datediff(F.lit(as_of), as_date("trade_date"))
    return Rule(
        "V12",
        LIMIT_MONITORING,
        f"No trade has been pending for more than {max_days} days on {as_of}",
        requires=("trade_id", "trade_date", "status"),
        scope=F.col("status") == "PENDING",
        fails=days_pending > max_days,
        evidence=("trade_id", "trade_date", days_pending.alias("days_pending")),
    )


def reported_to_repository() -> Rule:
    """V13: Check that every active trade has a trade repository reference.

    EMIR requires all active trades to be reported to a trade repository.
    """
    return Rule(
        "V13",
        REGULATORY,
        "Every active trade has a trade repository reference",
        requires=(
            "trade_id",
            "trade_date",
            "instrument_type",
            "status",
            "trade_repository_ref",
        ),
        scope=checks.is_active(),
        fails=checks.is_unreported(),
        evidence=("trade_id", "trade_date", "instrument_type"),
        regulatory_note="An active trade without a reference has not been reported under EMIR",
    )


def cleared_above_threshold(threshold: Decimal = Thresholds.clearing) -> Rule:
    """V14: Check that trades above ``threshold`` are flagged as eligible for clearing.

    Large trades are subject to mandatory central clearing.
    """
    amount = as_amount("notional_amount")
    eligible = as_flag("clearing_eligible")
    return Rule(
        "V14",
        REGULATORY,
        f"Every trade larger than {threshold:,} is marked as eligible for clearing",
        requires=("trade_id", "notional_amount", "clearing_eligible"),
        scope=amount > threshold,
        fails=~null_to_false(eligible),
        evidence=(
            "trade_id",
            amount.alias("notional_amount"),
            eligible.alias("clearing_eligible"),
        ),
    )


def unique_trade_ids() -> Rule:
    """V15: Check that trade IDs are unique.

    Duplicate trades would be double-counted and reported twice.
    """
    return _DuplicateIdRule(
        "V15",
        REGULATORY,
        "Each trade id is on one booking only",
        requires=("trade_id", "booking_timestamp"),
        subject=_count_bookings_per_id,
        fails=F.col("occurrence_count") > 1,
    )


def feed_suite() -> list[Rule]:
    """Return the eight rules used to accept or reject a raw feed."""
    return [
        mandatory_fields(),
        permitted_instrument(),
        known_counterparty(),
        date_order(),
        positive_notional(),
        within_credit_limit(),
        reported_to_repository(),
        unique_trade_ids(),
    ]


def clean_suite() -> list[Rule]:
    """Return the feed suite without the instrument rule (V2), which cleaning already enforces."""
    return [rule for rule in feed_suite() if rule.rule_id != "V2"]


def full_suite(as_of: date, thresholds: Thresholds = Thresholds()) -> list[Rule]:
    """Return all built-in rules. Running them requires both the positions and limits feeds."""
    return [
        mandatory_fields(),
        permitted_instrument(),
        known_counterparty(),
        date_order(),
        positive_notional(),
        exposure_reconciles(thresholds.tolerance),
        counts_reconcile(),
        total_reconciles(thresholds.tolerance),
        within_credit_limit(),
        no_large_trades(thresholds.large_trade),
        no_stale_pending(as_of, thresholds.pending_days),
        reported_to_repository(),
        cleared_above_threshold(thresholds.clearing),
        unique_trade_ids(),
    ]
