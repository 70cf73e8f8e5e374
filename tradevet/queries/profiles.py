"""Data profiles of the raw feeds, and their conformance with the data dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.operators import conformance, profiling
from tradevet.operators.joins import union_all
from tradevet.sources.tables import Tables


def repeated_id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trade ids with their distinct booking timestamps."""
    return profiling.profile_duplicate_ids(Tables(spark, data_dir).bookings)


def blank_counterparty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with a missing counterparty."""
    return profiling.profile_blank_counterparties(Tables(spark, data_dir).bookings)


def invalid_instrument_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings whose instrument is not permitted, with the raw value."""
    return profiling.profile_invalid_instruments(Tables(spark, data_dir).bookings)


def dirty_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids, blank counterparties and invalid instruments in one report."""
    return profiling.profile_dirty_data(Tables(spark, data_dir).bookings)


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's missing mandatory fields so they can be fixed at the source."""
    return profiling.missing_fields(Tables(spark, data_dir).bookings)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trade column: missing values, padding, cardinality, longest value and mode."""
    return profiling.profile_columns(Tables(spark, data_dir).bookings)


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the trade id sequence, which may indicate trades missing from the feed."""
    return profiling.sequence_gaps(Tables(spark, data_dir).bookings)


def booking_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trade column against the data dictionary's formats, allowed values and keys."""
    tables = Tables(spark, data_dir)
    return conformance.booking_conformance(tables.bookings, tables.limits)


def limit_and_position_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data dictionary checks on the limits and positions tables used by the rules."""
    tables = Tables(spark, data_dir)
    results_by_table = {
        "counterparty_limits": conformance.check_limit_conformance(tables.limits),
        "position_summary": conformance.check_position_conformance(
            tables.positions, tables.limits
        ),
    }
    return union_all(
        checks.select(
            F.lit(table).alias("table_name"), "column_name", "check_name", "violations"
        )
        for table, checks in results_by_table.items()
    )
