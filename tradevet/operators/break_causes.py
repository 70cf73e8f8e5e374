"""Root cause analysis of reconciliation breaks between the trade feed and the risk system.

A break's gap is its position minus its trades, by trade count and in EUR. A proposal adjusts one
record's contribution, and its effect is the part of the gap that the adjustment would explain.

* EVIDENT proposals correct records with detectable errors. All of them are reported.
* MATCHES_GAP proposals are speculative adjustments to records that look valid, for example where
  the risk system may still hold an earlier booking. One is reported only if its effect equals the
  gap, or the residual after the evident proposals. Multiple matches for a break are alternatives.
* A REMAINDER is the unexplained residual, which most likely originates in the risk system.

Every record yields a fixed number of proposals, each tested only against its own break; subsets
and pairs of records are never searched.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import Thresholds
from tradevet.functions.logic import (
    first_matching_label,
    null_to_false,
    concat_matching_labels,
)
from tradevet.functions.money import exceeds_tolerance, null_to_zero, total
from tradevet.functions.parsing import as_amount, ascii_upper, strip_whitespace
from tradevet.operators import reconciliation
from tradevet.operators.checks import is_active
from tradevet.operators.cleaning import (
    is_permitted_instrument,
    filter_permitted_instruments,
    latest_bookings,
    standardise,
)
from tradevet.operators.fx import convert_at_current_rates
from tradevet.operators.joins import join_on, lookup, union_all
from tradevet.operators.spelling import find_closest_ids
from tradevet.sources.scratch import materialise

_BREAK_KEY = ("counterparty_id", "currency")
_BOOKING_KEY = ("trade_id", "booking_timestamp")
_TERM_COLUMNS = (
    "counterparty_id",
    "notional_currency",
    "notional_amount",
    "status",
    "instrument_type",
)
_DECIMAL_SHIFT_FACTORS = tuple(Decimal(10) ** power for power in (-3, -2, -1, 1, 2, 3))


def explain_breaks(
    bookings: DataFrame,
    positions: DataFrame,
    rates: DataFrame,
    tolerance: Decimal = Thresholds.tolerance,
) -> DataFrame:
    """Return at least one row with a cause per ``reconciliation.reconcile_by_currency`` break."""
    standardised = standardise(bookings)
    latest = latest_bookings(standardised).select(*_BOOKING_KEY, *_TERM_COLUMNS)
    is_included = is_active() & is_permitted_instrument(F.col("instrument_type"))
    contributions = materialise(
        _with_contribution(latest, rates, "counted", is_included)
    )
    trades = filter_permitted_instruments(contributions.select(*latest.columns))
    snapshot = reconciliation.get_position_snapshot(positions)

    corrections = [
        _propose_trade_corrections(contributions, snapshot, rates),
        _propose_position_corrections(snapshot),
    ]
    evident_effects = materialise(_compute_adjustment_effects(union_all(corrections)))
    reconciled = reconciliation.reconcile_by_currency(
        trades, positions, rates, tolerance
    )
    breaks = materialise(_with_residuals(reconciled, evident_effects, tolerance))

    open_breaks = breaks.filter("is_open")
    superseded = _compute_adjustment_effects(
        _propose_superseded_bookings(standardised, contributions, rates)
    )
    candidates = [
        lookup(superseded, open_breaks, _BREAK_KEY, "inner", null_safe=True),
        _propose_speculative_corrections(contributions, open_breaks),
        _propose_unmatched_reassignments(contributions, breaks, evident_effects),
    ]
    matches_gap = _effect_matches("gap", tolerance) | _effect_matches("rest", tolerance)
    matches = materialise(union_all(candidates).filter(matches_gap))

    explained_keys = matches.select(*_BREAK_KEY).distinct()
    unexplained = join_on(
        open_breaks, explained_keys, _BREAK_KEY, "anti", null_safe=True
    )
    findings = {
        "EVIDENT": lookup(evident_effects, breaks, _BREAK_KEY, "inner", null_safe=True),
        "MATCHES_GAP": matches,
        "REMAINDER": _classify_residuals(unexplained),
    }
    all_findings = union_all(
        df.withColumn("basis", F.lit(basis)) for basis, df in findings.items()
    )
    break_cols = ("outcome", "gap_count", "gap_eur")
    return all_findings.select(
        *_BREAK_KEY,
        *break_cols,
        "basis",
        "cause",
        *_BOOKING_KEY,
        "effect_count",
        "effect_eur",
    )


def _contribution(
    counterparty: Column, currency: Column, trade_count: Column, amount_eur: Column
) -> Column:
    return F.struct(
        F.struct(
            counterparty.alias("counterparty_id"), currency.alias("currency")
        ).alias("key"),
        F.zeroifnull(trade_count).cast("bigint").alias("effect_count"),
        null_to_zero(amount_eur).alias("effect_eur"),
    )


def _booked_contribution(amount_eur: Column) -> Column:
    return _contribution(
        F.col("counterparty_id"), F.col("notional_currency"), F.lit(1), amount_eur
    )


def _with_contribution(
    bookings: DataFrame, rates: DataFrame, output_col: str, is_included: Column
) -> DataFrame:
    """Add each booking's contribution to the trade-side totals, or null if it is excluded."""
    converted = convert_at_current_rates(bookings, rates).drop("eur_rate")
    return converted.withColumn(
        output_col, F.when(is_included, _booked_contribution(F.col("amount_eur")))
    )


def _compute_adjustment_effects(proposals: DataFrame) -> DataFrame:
    """Compute the effect of replacing ``counted`` with ``proposed`` on each affected key."""
    keys = F.array_distinct(F.array_compact(F.array("counted.key", "proposed.key")))

    def compute_delta(measure: str) -> Column:
        added, removed = (
            F.when(F.col(side)["key"] == F.col("key"), F.col(side)[measure]).otherwise(
                0
            )
            for side in ("proposed", "counted")
        )
        return (added - removed).alias(measure)

    return (
        proposals.filter(~F.col("counted").eqNullSafe(F.col("proposed")))
        .withColumn("key", F.explode(keys))
        .select(
            "key.*",
            "cause",
            *_BOOKING_KEY,
            compute_delta("effect_count"),
            compute_delta("effect_eur"),
        )
    )


def _fuzzy_match_counterparties(
    contributions: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Match unknown booked ids that are within one edit of exactly one id in the snapshot."""
    known_ids = snapshot.select(
        strip_whitespace("counterparty_id").alias("counterparty_id")
    ).distinct()
    booked_ids = materialise(contributions.select("counterparty_id").distinct())
    closest = find_closest_ids(
        booked_ids.join(known_ids, "counterparty_id", "anti"),
        known_ids,
        "counterparty_id",
    )
    return closest.filter(F.col("candidates") == 1).select(
        "counterparty_id", "suggested_id"
    )


def _normalised_amount() -> Column:
    """Strip the notional's sign, symbols and thousands separators, and use a decimal point."""
    raw_amount = F.col("notional_amount")
    with_decimal_point = F.regexp_replace(raw_amount, r",(\d{1,2})\z", ".$1")
    digits = F.regexp_replace(with_decimal_point, r"^[^\d.]++|[^\d.]++\z|,", "")
    keep_raw = (as_amount("notional_amount") >= 0) | (digits == "")
    return F.when(keep_raw, raw_amount).otherwise(digits)


def _propose_trade_corrections(
    contributions: DataFrame, snapshot: DataFrame, rates: DataFrame
) -> DataFrame:
    """Propose contributions for the latest bookings with their data entry errors corrected."""
    suggested_ids = _fuzzy_match_counterparties(contributions, snapshot)
    corrections = {
        "counterparty_id": F.coalesce("suggested_id", "counterparty_id"),
        "notional_currency": ascii_upper("notional_currency"),
        "status": ascii_upper("status"),
        "notional_amount": _normalised_amount(),
    }
    has_null_key = (
        F.col("counterparty_id").isNull() | F.col("notional_currency").isNull()
    )
    error_conditions = {
        "REJECTED_INSTRUMENT": ~is_permitted_instrument(F.col("instrument_type")),
        **{
            f"MISKEYED_{name.upper()}": value != F.col(name)
            for name, value in corrections.items()
        },
        "MISSING_COUNTERPARTY_OR_CURRENCY": has_null_key,
    }
    candidates = lookup(
        contributions.filter(corrections["status"] == "ACTIVE"),
        suggested_ids,
        ["counterparty_id"],
    )
    corrected = candidates.withColumns(
        {"cause": concat_matching_labels(error_conditions), **corrections}
    )
    flagged = materialise(corrected.filter(F.col("cause") != ""))
    return _with_contribution(flagged, rates, "proposed", is_active() & ~has_null_key)


def _propose_position_corrections(snapshot: DataFrame) -> DataFrame:
    """Propose contributions for position rows after deduplicating them and trimming their ids."""
    raw_id = F.col("counterparty_id")
    trimmed_id = strip_whitespace("counterparty_id")
    row_count = F.col("count")

    def build_contribution(counterparty: Column, multiplier: Column) -> Column:
        trade_count = F.col("active_trade_count")
        amount_eur = F.col("net_notional_eur")
        return _contribution(
            counterparty,
            F.col("currency"),
            -multiplier * trade_count,
            -multiplier * amount_eur,
        )

    error_conditions = {
        "REPEATED_POSITION": row_count > 1,
        "PADDED_POSITION": raw_id != trimmed_id,
    }
    position_counts = snapshot.groupBy(
        *_BREAK_KEY, "active_trade_count", "net_notional_eur"
    ).count()
    return position_counts.select(
        concat_matching_labels(error_conditions).alias("cause"),
        build_contribution(raw_id, row_count).alias("counted"),
        build_contribution(trimmed_id, F.lit(1)).alias("proposed"),
    )


def _propose_superseded_bookings(
    standardised: DataFrame, contributions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Propose bookings that deduplication dropped but the risk system may still hold.

    A booking without an id is a separate trade, so it adds to the retained booking instead of
    replacing it.
    """
    version = F.struct("booking_timestamp", *_TERM_COLUMNS)
    latest = contributions.select("trade_id", "counted", version.alias("chosen"))
    joined = lookup(
        standardised.select(*_BOOKING_KEY, *_TERM_COLUMNS),
        latest,
        ["trade_id"],
        null_safe=True,
    )
    superseded = materialise(
        joined.filter(version != F.col("chosen")).drop("chosen").distinct()
    )
    has_id = null_to_false(F.col("trade_id") != "")
    return _with_contribution(superseded, rates, "proposed", is_active()).withColumns(
        {
            "cause": F.when(has_id, "SUPERSEDED_BOOKING").otherwise("MISSING_TRADE_ID"),
            "counted": F.when(has_id, F.col("counted")),
        }
    )


def _propose_speculative_corrections(
    contributions: DataFrame, breaks: DataFrame
) -> DataFrame:
    """Propose speculative corrections for the trades in each break.

    A trade may be missing from the risk system, have a misplaced decimal point, or lack a status.
    """

    def build_proposal(cause: str, count_delta: int, factor: Decimal | int) -> Column:
        return F.struct(
            F.lit(cause).alias("cause"),
            F.lit(count_delta).alias("effect_count"),
            null_to_zero(F.col("amount_eur") * factor).alias("effect_eur"),
        )

    is_included = F.col("counted").isNotNull()
    decimal_shifts = [
        build_proposal("SLIPPED_DECIMAL_POINT", 0, factor - 1)
        for factor in _DECIMAL_SHIFT_FACTORS
    ]
    proposals = F.when(
        is_included, F.array(build_proposal("NOT_IN_POSITION", -1, -1), *decimal_shifts)
    ).otherwise(F.array(build_proposal("MISSING_STATUS", 1, 1)))
    candidates = contributions.filter(is_included | F.col("status").isNull())
    keyed_trades = candidates.withColumnRenamed("notional_currency", "currency")
    return lookup(keyed_trades, breaks, _BREAK_KEY, "inner", null_safe=True).select(
        "*", F.inline(proposals)
    )


def _propose_unmatched_reassignments(
    contributions: DataFrame, breaks: DataFrame, evident_effects: DataFrame
) -> DataFrame:
    """Propose reassigning a trade with no position to a break whose residual equals its amount.

    The trade must match that break on counterparty or currency, and be the only unmatched trade of
    that amount to do so. Trades already reassigned by an evident correction are excluded.
    """
    reassigned_ids = (
        evident_effects.filter(F.col("effect_count") > 0).select("trade_id").dropna()
    )
    candidates = contributions.dropna(subset="counted").join(
        reassigned_ids, "trade_id", "anti"
    )
    keyed_trades = candidates.withColumnRenamed("notional_currency", "currency")
    no_position_keys = breaks.filter(F.col("outcome") == "NO_POSITION").select(
        *_BREAK_KEY
    )

    def explode_partial_keys(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*", F.posexplode(F.array(*_BREAK_KEY)).alias("clue_kind", "clue")
        )
        return exploded.dropna(subset="clue")

    unmatched_trades = (
        explode_partial_keys(
            lookup(keyed_trades, no_position_keys, _BREAK_KEY, "semi", null_safe=True)
        )
        .groupBy(
            "clue_kind", "clue", F.coalesce("amount_eur", "amount").alias("rest_eur")
        )
        .agg(
            F.count("*").alias("rest_count"),
            F.min(F.struct(*_BOOKING_KEY, *_BREAK_KEY)).alias("stray"),
        )
        .filter(F.col("rest_count") == 1)
    )
    join_keys = ["clue_kind", "clue", "rest_eur", "rest_count"]
    matched = lookup(
        explode_partial_keys(breaks.filter("is_open")),
        unmatched_trades,
        join_keys,
        "inner",
    )
    matched = matched.drop("clue_kind", "clue").distinct()
    return matched.select(
        "*",
        *[f"stray.{name}" for name in _BOOKING_KEY],
        F.lit("MISPLACED_TRADE").alias("cause"),
        F.col("rest_count").alias("effect_count"),
        F.col("rest_eur").alias("effect_eur"),
    )


def _with_residuals(
    reconciled: DataFrame, evident_effects: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return each break's gap, residual after evident corrections (``rest_*``) and ``is_open``."""
    effect_totals = evident_effects.groupBy(*_BREAK_KEY).agg(
        F.sum("effect_count").alias("count"), total("effect_eur").alias("eur")
    )
    breaks = join_on(
        reconciled.filter("outcome <> 'MATCHED'"),
        effect_totals,
        _BREAK_KEY,
        null_safe=True,
    )
    position = F.col("position_eur")
    gap_count = F.col("position_count") - F.col("trade_count")
    gap_eur = position - F.col("trade_eur")
    residual_count = gap_count - F.zeroifnull("count")
    residual_eur = gap_eur - null_to_zero("eur")
    is_closed = (residual_count == 0) & ~exceeds_tolerance(
        position - residual_eur, position, tolerance
    )
    return breaks.select(
        *_BREAK_KEY,
        "outcome",
        gap_count.alias("gap_count"),
        gap_eur.alias("gap_eur"),
        residual_count.alias("rest_count"),
        residual_eur.alias("rest_eur"),
        (F.col("count").isNull() | ~is_closed).alias("is_open"),
    )


def _effect_matches(target_prefix: str, tolerance: Decimal) -> Column:
    amount_matches = ~exceeds_tolerance(
        F.col("effect_eur"), F.col(f"{target_prefix}_eur"), tolerance
    )
    return amount_matches & (F.col("effect_count") == F.col(f"{target_prefix}_count"))


def _classify_residuals(breaks: DataFrame) -> DataFrame:
    count_matches = F.col("rest_count") == 0
    amount_matches = F.abs("rest_eur") < 1
    cause_conditions = {
        "MISSING_POSITION": F.col("outcome") == "NO_POSITION",
        "UNPRICED_TRADES": F.col("outcome") == "UNPRICED",
        "EMPTY_POSITION": count_matches
        & amount_matches
        & (F.col("outcome") == "NO_TRADES"),
        "UNEXPLAINED_AMOUNT": count_matches,
        "UNEXPLAINED_COUNT": amount_matches,
    }
    return breaks.withColumns(
        {
            "cause": first_matching_label(cause_conditions, otherwise="UNEXPLAINED"),
            "effect_count": F.col("rest_count"),
            "effect_eur": F.col("rest_eur"),
        }
    )
