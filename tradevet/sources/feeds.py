"""Definitions and readers for the three input feeds used by validation and the warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradevet.errors import InvalidFeedError
from tradevet.schemas import LIMITS, POSITIONS, TRADE_COLUMNS, build_string_schema
from tradevet.sources.csv_tables import conform_to_schema, read_csv
from tradevet.sources.deliveries import replace_null_tokens
from tradevet.sources.store import TableStore


@dataclass(frozen=True)
class Feed:
    """A feed's name in deliveries, its staging table, its schema and its amount column."""

    name: str
    table: str
    schema: StructType
    amount_column: str


TRADE_FEED = Feed(
    "trades", "transactions", build_string_schema(TRADE_COLUMNS), "notional_amount"
)
LIMIT_FEED = Feed("limits", "counterparty_limits", LIMITS, "credit_limit_eur")
POSITION_FEED = Feed("positions", "position_summary", POSITIONS, "net_notional_eur")
FEEDS = (TRADE_FEED, LIMIT_FEED, POSITION_FEED)


@dataclass(frozen=True, eq=False)
class Feeds:
    """Raw or cleaned trades, and the reference tables they are validated against."""

    trades: DataFrame
    limits: DataFrame | None = None
    positions: DataFrame | None = None


@dataclass(frozen=True)
class FeedPaths:
    """Input paths for the feeds.

    Each path is a CSV file or folder with headers, a Parquet table whose name ends in
    ``.parquet``, or the output folder of the staging load. See ``read_csv`` for ``multiline``.
    """

    trades: str
    limits: str | None = None
    positions: str | None = None
    multiline: bool = True

    def read(self, spark: SparkSession) -> Feeds:
        """Read the feeds, replacing null tokens in trades and validating the limits key."""
        trades_df = _read_feed(spark, self.trades, TRADE_FEED, self.multiline)
        return Feeds(
            replace_null_tokens(trades_df, TRADE_COLUMNS),
            read_limits(spark, self.limits, self.multiline) if self.limits else None,
            (
                _read_feed(spark, self.positions, POSITION_FEED, self.multiline)
                if self.positions
                else None
            ),
        )


def _read_feed(
    spark: SparkSession, path: str, feed: Feed, multiline: bool
) -> DataFrame:
    if is_parquet(path):
        return conform_to_schema(spark.read.parquet(path), feed.schema)
    staging_store = TableStore(spark, path)
    if feed.table in staging_store:
        return conform_to_schema(staging_store.read(feed.table), feed.schema)
    return read_csv(spark, path, feed.schema, multiline=multiline)


def read_limits(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the limits feed and validate its primary key."""
    limits_df = _read_feed(spark, path, LIMIT_FEED, multiline)
    require_unique_counterparties(limits_df)
    return limits_df


def is_parquet(path: str) -> bool:
    """Return whether the file or folder path has a ``.parquet`` suffix."""
    return path.rstrip("/").endswith(".parquet")


def require_unique_counterparties(limits: DataFrame) -> None:
    """Raise on a null or duplicate counterparty ID, which would drop or fan out joined trades."""
    key_counts_df = limits.groupBy("counterparty_id").count()
    invalid_keys_df = key_counts_df.filter(
        F.col("counterparty_id").isNull() | (F.col("count") > 1)
    )
    examples = invalid_keys_df.orderBy("counterparty_id").take(5)
    if examples:
        details = ", ".join(f"{key!r} on {count} row(s)" for key, count in examples)
        raise InvalidFeedError(
            f"counterparty_id must be unique and not null in limits: {details}"
        )
