"""Clean raw bookings: standardise, deduplicate to the latest booking, then filter by instrument.

The order matters. If a trade's latest booking has an instrument that is not permitted, the trade
is dropped; it does not fall back to an older, valid booking.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import PERMITTED_INSTRUMENTS
from tradevet.functions.logic import (
    first_matching_label,
    null_to_false,
    concat_matching_labels,
)
from tradevet.functions.parsing import as_amount, as_date, as_text, as_timestamp
from tradevet.functions.times import timestamp_ntz_literal
from tradevet.operators.joins import union_all
from tradevet.operators.ordering import first_per_key, mark_first
from tradevet.operators.sieve import split_possible_matches, split_possible_duplicates
from tradevet.schemas import DATE_COLUMNS, TRADE_COLUMNS

# The columns holding a trade's terms, in tie-break order.
TERM_COLUMNS = tuple(
    c for c in TRADE_COLUMNS if c not in ("trade_id", "booking_timestamp")
)
_TIME_COLUMNS = (*DATE_COLUMNS, "booking_timestamp")


def strip_text(
    bookings: DataFrame, columns: Sequence[str] = TRADE_COLUMNS
) -> DataFrame:
    """Trim whitespace. The string ``nan`` becomes null, and blank values become empty strings."""
    return bookings.withColumns({name: as_text(name) for name in columns})


def parse_dates(
    bookings: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Parse the date columns; unparseable values become null."""
    return bookings.withColumns({name: as_date(name) for name in columns})


def parse_booking_time(bookings: DataFrame) -> DataFrame:
    """Parse ``booking_timestamp``; unparseable values become null."""
    return bookings.withColumn("booking_timestamp", as_timestamp("booking_timestamp"))


def standardise(bookings: DataFrame) -> DataFrame:
    """Trim the trade columns and parse the dates and timestamp. Other columns pass through."""
    text_columns = [name for name in TRADE_COLUMNS if name not in _TIME_COLUMNS]
    return (
        strip_text(bookings, text_columns)
        .transform(parse_dates)
        .transform(parse_booking_time)
    )


def preference_order() -> list[Column]:
    """Return the deduplication order: latest first, with ties broken by content, not arrival."""
    return [
        F.desc_nulls_last("booking_timestamp"),
        *map(F.asc_nulls_last, TERM_COLUMNS),
    ]


def preference_key() -> Column:
    """Build a struct that sorts standardised bookings in :func:`preference_order`.

    Its minimum over any set of bookings is the preferred one, with all its columns as fields.
    """
    booked_at = F.col("booking_timestamp")
    return F.struct(
        booked_at.isNull().alias("_untimed"),
        (timestamp_ntz_literal(datetime.max) - booked_at).alias("_age"),
        *[
            field
            for name in TERM_COLUMNS
            for field in (F.expr(f"{name} IS NULL AS _no_{name}"), name)
        ],
        "booking_timestamp",
    )


def latest_bookings(standardised: DataFrame) -> DataFrame:
    """Return the preferred booking for each trade. All null ids count as one trade."""
    return first_per_key(
        standardised.select(*TRADE_COLUMNS), ["trade_id"], preference_order()
    )


def is_permitted_instrument(instrument: Column) -> Column:
    """Return whether the instrument is permitted; false for null."""
    return null_to_false(instrument.isin(*PERMITTED_INSTRUMENTS))


def filter_permitted_instruments(trades: DataFrame) -> DataFrame:
    """Drop the rows whose instrument cannot be priced or reported."""
    return trades.filter(is_permitted_instrument(F.col("instrument_type")))


def clean(bookings: DataFrame) -> DataFrame:
    """Return one row per valid trade, taken from its preferred booking, in a single shuffle."""
    return (
        standardise(bookings)
        .transform(latest_bookings)
        .transform(filter_permitted_instruments)
    )


def with_amount(trades: DataFrame) -> DataFrame:
    """Add ``amount``, the notional as a decimal. Cleaning leaves the notional as a string."""
    return trades.withColumn("amount", as_amount("notional_amount"))


def count_bookings_per_trade(bookings: DataFrame) -> DataFrame:
    """Return the ``count`` of raw bookings for each standardised ``trade_id``."""
    return bookings.groupBy(as_text("trade_id").alias("trade_id")).count()


def split_duplicate_candidates(
    bookings: DataFrame, *existing: DataFrame, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split raw bookings into those with a guaranteed unique trade id and possible duplicates.

    ``existing`` holds standardised trades to check for duplicates against as well. ``counts`` is
    the materialised result of :func:`count_bookings_per_trade`, and saves a scan of the bookings.
    """
    key = [as_text("trade_id")]
    existing_ids = [trades.select("trade_id") for trades in existing]
    if counts is None:
        return split_possible_duplicates(bookings, key, *existing_ids)
    duplicate_ids = counts.filter(F.col("count") > 1).select("trade_id")
    return split_possible_matches(
        bookings, key, union_all([duplicate_ids, *existing_ids])
    )


def merge_bookings(
    bookings: DataFrame,
    *existing: DataFrame,
    one_pass: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each trade's preferred booking and ``bookings_seen``, regardless of instrument.

    ``existing`` holds earlier results of this function for the same trades. Merging is
    associative, so a feed can be processed in arbitrary batches and in any order. With
    ``one_pass``, all bookings are shuffled but read only once, which suits input that is expensive
    to parse. See :func:`split_duplicate_candidates` for ``counts``.
    """
    raw = bookings.select(*TRADE_COLUMNS)
    splits = (
        (raw.limit(0), raw)
        if one_pass
        else split_duplicate_candidates(raw, *existing, counts=counts)
    )
    unique, candidates = (
        standardise(df).withColumn("bookings_seen", F.lit(1)) for df in splits
    )
    return unique.unionByName(
        union_all([candidates, *existing])
        .groupBy("trade_id")
        .agg(
            F.min(preference_key()).alias("best"),
            F.sum("bookings_seen").alias("bookings_seen"),
        )
        .select(
            "trade_id", *[f"best.{name}" for name in TRADE_COLUMNS[1:]], "bookings_seen"
        )
    )


def audit_cleaning(bookings: DataFrame) -> DataFrame:
    """Return every booking, standardised and annotated with its cleaning outcome.

    ``disposition`` is KEPT, INVALID_INSTRUMENT or SUPERSEDED. ``changed_columns`` lists the columns
    that were trimmed or became null, and ``original`` holds the raw booking. Ties between equal
    bookings are broken by the earliest ``received_at``, if the feed has that column.
    """

    def is_changed(name: str) -> Column:
        was_stripped = F.expr(f"NOT (original.{name} <=> _stripped.{name})")
        if name not in _TIME_COLUMNS:
            return was_stripped
        return was_stripped | F.expr(f"original.{name} IS NOT NULL AND {name} IS NULL")

    changed_columns = concat_matching_labels(
        {name: is_changed(name) for name in TRADE_COLUMNS}
    )
    unique, candidates = (
        strip_text(df.withColumn("original", F.struct(*TRADE_COLUMNS)))
        .withColumn("_stripped", F.struct(*TRADE_COLUMNS))
        .transform(parse_dates)
        .transform(parse_booking_time)
        .withColumn("changed_columns", changed_columns)
        .drop("_stripped")
        for df in split_duplicate_candidates(bookings)
    )
    arrival_order = ["received_at"] if "received_at" in bookings.columns else []
    order = [*preference_order(), *arrival_order, "changed_columns", "original"]
    disposition = first_matching_label(
        {
            "SUPERSEDED": ~F.col("_chosen"),
            "KEPT": is_permitted_instrument(F.col("instrument_type")),
        },
        otherwise="INVALID_INSTRUMENT",
    )
    ranked = mark_first(candidates, ["trade_id"], order, "_chosen")
    flagged = unique.withColumn("_chosen", F.lit(True)).unionByName(ranked)
    return flagged.withColumn("disposition", disposition).drop("_chosen")
