"""Data profiling of the raw feed before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.domain import MANDATORY_COLUMNS
from tradevet.functions.logic import explode_matching_labels
from tradevet.functions.parsing import strip_whitespace
from tradevet.operators.checks import has_unknown_instrument, has_null_mandatory_field
from tradevet.operators.joins import lookup, union_all
from tradevet.operators.ordering import Running, with_preceding_aggregates
from tradevet.schemas import TRADE_COLUMNS


def count_bookings_per_id(bookings: DataFrame) -> DataFrame:
    """Return the ``occurrence_count`` of each raw trade id, including null."""
    return bookings.groupBy("trade_id").agg(F.count("*").alias("occurrence_count"))


def find_duplicate_ids(bookings: DataFrame) -> DataFrame:
    """Return trade ids that appear on more than one booking, with their ``occurrence_count``."""
    return count_bookings_per_id(bookings).filter(F.col("occurrence_count") > 1)


def get_bookings_by_ids(bookings: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the id and timestamp of every booking whose ``trade_id`` is in ``ids``."""
    versions = bookings.select("trade_id", "booking_timestamp")
    return lookup(
        versions, ids.select("trade_id"), ["trade_id"], "left_semi", null_safe=True
    )


def get_bookings_with_duplicate_ids(bookings: DataFrame) -> DataFrame:
    """Return the id and timestamp of every booking with a duplicate trade id."""
    return get_bookings_by_ids(bookings, find_duplicate_ids(bookings))


def _with_finding_count(findings: DataFrame, count_expr: Column) -> DataFrame:
    return findings.withColumn("finding_count", findings.agg(count_expr).scalar())


def profile_duplicate_ids(bookings: DataFrame) -> DataFrame:
    """List each duplicate id's distinct booking times, with the count of non-null duplicate ids."""
    count = find_duplicate_ids(bookings).agg(F.count("trade_id")).scalar()
    return (
        get_bookings_with_duplicate_ids(bookings)
        .distinct()
        .withColumn("finding_count", count)
    )


def profile_blank_counterparties(bookings: DataFrame) -> DataFrame:
    """List bookings whose counterparty is null or empty, with their total count."""
    blank = bookings.filter(
        F.col("counterparty_id").isNull() | (F.col("counterparty_id") == "")
    )
    return _with_finding_count(
        blank.select("trade_id", "counterparty_id"), F.count("*")
    )


def profile_invalid_instruments(bookings: DataFrame) -> DataFrame:
    """List bookings whose raw instrument type is not permitted, with their total count."""
    invalid = bookings.filter(has_unknown_instrument())
    return _with_finding_count(
        invalid.select("trade_id", "instrument_type"), F.count("*")
    )


def profile_dirty_data(bookings: DataFrame) -> DataFrame:
    """Union the id, counterparty and instrument profiles, labelled by the ``finding`` column."""
    profiles = {
        "DUPLICATE_ID": profile_duplicate_ids(bookings),
        "BLANK_COUNTERPARTY": profile_blank_counterparties(bookings),
        "INVALID_INSTRUMENT": profile_invalid_instruments(bookings),
    }
    return union_all(
        df.select(F.lit(finding), "*").toDF(
            "finding", "trade_id", "shown_value", "finding_count"
        )
        for finding, df in profiles.items()
    )


def missing_fields(
    bookings: DataFrame, columns: Sequence[str] = MANDATORY_COLUMNS
) -> DataFrame:
    """Return one row per null mandatory field, with the trade id and column name."""
    null_field = explode_matching_labels(
        {name: F.col(name).isNull() for name in columns}
    )
    incomplete = bookings.filter(has_null_mandatory_field(columns))
    return incomplete.select("trade_id", null_field.alias("null_field"))


def profile_columns(df: DataFrame, columns: Sequence[str] = TRADE_COLUMNS) -> DataFrame:
    """Compute null, blank, padded and distinct counts, maximum length and mode per string column.

    A single scan counts value frequencies; each metric is then evaluated once per distinct value.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    frequencies = unpivoted.groupBy("column_name", "value").count()
    # Add a zero-count null so every column gets an output row, even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    value = F.col("value")
    count = F.col("count")
    trimmed = F.col("bare")

    def count_values_if(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        union_all([frequencies, placeholders])
        .withColumn("bare", strip_whitespace("value"))
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_values_if(value.isNull()).alias("null_count"),
            count_values_if(trimmed == "").alias("blank_count"),
            count_values_if((trimmed != "") & (trimmed != value)).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def _run_boundaries(numbers: DataFrame) -> DataFrame:
    """Return the start and end of each run of consecutive numbers, split at multiples of 64.

    Each block of 64 numbers is packed into one bitmask, reducing the shuffle for dense sequences.
    """
    masks = numbers.groupBy(F.shiftright("number", 6).alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(number % 64 AS INT)))").alias("used")
    )
    mask = F.col("used")
    is_start = (
        F.getbit(mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1))), "bit") == 1
    )
    is_end = (
        F.getbit(mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1))), "bit")
        == 1
    )
    return (
        masks.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(is_start | is_end)
        .select(
            (F.col("block") * 64 + F.col("bit")).alias("number"),
            is_start.alias("opens_run"),
        )
    )


def sequence_gaps(bookings: DataFrame) -> DataFrame:
    """Find gaps in the trade id sequence, which may indicate missing trades."""
    digits = F.regexp_extract(strip_whitespace("trade_id"), r"^TRD-(\d{1,18})\z", 1)
    id_numbers = bookings.select(
        F.nullif(digits, F.lit("")).cast("bigint").alias("number")
    )
    number = F.col("number")
    previous = F.col("previous")
    return (
        with_preceding_aggregates(
            _run_boundaries(id_numbers), [], ["number"], previous=Running.max("number")
        )
        .filter(F.col("opens_run") & (number - previous > 1))
        .select(
            (previous + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous - 1).alias("missing_count"),
        )
    )
