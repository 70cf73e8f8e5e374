"""Exception lists for the raw staged bookings, tagged for follow-up."""

from pyspark.sql import DataFrame, SparkSession

from tradevet.operators import exception_lists, profiling
from tradevet.operators.exposure import BREACH_COLUMNS
from tradevet.plans import follow_up, staging
from tradevet.schemas import DATE_COLUMNS
from tradevet.sources.scratch import create_scratch_folder
from tradevet.sources.store import TableStore
from tradevet.sources.tables import Tables


def null_mandatory_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with a null in a mandatory field."""
    return exception_lists.null_mandatory_fields(Tables(spark, data_dir).bookings)


def impossible_date_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-order date pair, tagged by failure type."""
    return exception_lists.impossible_date_sequences(Tables(spark, data_dir).bookings)


def negative_notionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with a zero or negative notional."""
    return exception_lists.negative_notionals(Tables(spark, data_dir).bookings)


def ranked_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known counterparties that exceed their limit, ranked by breach amount."""
    tables = Tables(spark, data_dir)
    return exception_lists.ranked_limit_breaches(tables.bookings, tables.limits)


def missing_repository_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active bookings whose repository reference is null or empty."""
    return exception_lists.missing_repository_references(
        Tables(spark, data_dir).bookings
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate trade id with its booking count."""
    return profiling.find_duplicate_ids(Tables(spark, data_dir).bookings)


def staged_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered files, save all six exception lists and return their union."""
    store = TableStore.temporary(spark)
    staging.load_staging(Tables(spark, data_dir).delivered_files, store)
    paths = follow_up.save_exception_lists(store, create_scratch_folder(spark, "lists"))
    return follow_up.read_exception_lists(spark, paths).select(
        "list_name",
        "trade_id",
        "failure_type",
        *DATE_COLUMNS,
        "instrument_type",
        "notional_amount",
        "occurrence_count",
        *BREACH_COLUMNS,
    )
