"""Build the six exception lists from staged data and save them for manual remediation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.functions.parsing import as_amount
from tradevet.operators import exception_lists, profiling
from tradevet.operators.joins import union_all
from tradevet.sources.feeds import LIMIT_FEED, TRADE_FEED
from tradevet.sources.fixed_paths import publish_parquet
from tradevet.sources.store import TableStore


def save_exception_lists(staging: TableStore, output: str) -> dict[str, str]:
    """Overwrite all six lists in ``output``, including empty ones, and return their paths by name.

    Trades are not cleaned or deduplicated, so a trade delivered twice is counted twice. Limits
    files are resent regularly, so each distinct limit is checked once, independently of the others.
    """
    trades = staging.read(TRADE_FEED.table)
    credit_limit = as_amount("credit_limit_eur").alias("credit_limit_eur")
    limits = staging.read(LIMIT_FEED.table).select(
        "counterparty_id", "counterparty_name", credit_limit
    )
    exceptions_by_name = {
        "sql_null_mandatory": exception_lists.null_mandatory_fields(trades),
        "sql_date_sequence": exception_lists.impossible_date_sequences(trades),
        "sql_negative_notional": exception_lists.negative_notionals(trades),
        "sql_limit_breaches": exception_lists.ranked_limit_breaches(
            trades, limits.distinct()
        ),
        "sql_missing_emir": exception_lists.missing_repository_references(trades),
        "sql_duplicate_ids": profiling.find_duplicate_ids(trades),
    }
    return publish_parquet(exceptions_by_name, output)


def read_exception_lists(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Union the saved exception lists into one DataFrame with a ``list_name`` column."""
    return union_all(
        spark.read.parquet(path).select(F.lit(name).alias("list_name"), "*")
        for name, path in paths.items()
    )
