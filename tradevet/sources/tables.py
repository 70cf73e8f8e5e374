"""The standard input tables, stored in one folder as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradevet import schemas
from tradevet.session import apply_defaults
from tradevet.sources.feeds import FeedPaths

TABLE_SCHEMAS: dict[str, StructType] = {
    "raw_transactions": schemas.BOOKINGS,
    "counterparty_limits": schemas.LIMITS,
    "position_summary": schemas.POSITIONS,
    "feed_files": schemas.DELIVERED_FILES,
    "fx_rates": schemas.FX_RATES,
    "limit_updates": schemas.LIMIT_UPDATES,
    "counterparty_parents": schemas.OWNERSHIP,
    "spot_checks": schemas.SPOT_CHECKS,
}


@dataclass(frozen=True)
class Tables:
    """Reads the standard tables from a folder using their declared schemas.

    Creating an instance applies any batch defaults that the session has not already set.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    @property
    def feed_paths(self) -> FeedPaths:
        """Paths of the trade and limit tables, for jobs that read their own input."""
        return FeedPaths(
            self.path("raw_transactions"), self.path("counterparty_limits")
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def bookings(self) -> DataFrame:
        """Raw bookings as exported, with their arrival timestamps."""
        return self._read("raw_transactions")

    @property
    def limits(self) -> DataFrame:
        """The approved counterparties and their credit limits."""
        return self._read("counterparty_limits")

    @property
    def positions(self) -> DataFrame:
        """The risk system's snapshots of active trades."""
        return self._read("position_summary")

    @property
    def delivered_files(self) -> DataFrame:
        """CSV files as delivered, one row per file."""
        return self._read("feed_files")

    @property
    def rates(self) -> DataFrame:
        """Daily exchange rates, in EUR per unit."""
        return self._read("fx_rates")

    @property
    def limit_updates(self) -> DataFrame:
        """Approvals, reapprovals and revocations of limits."""
        return self._read("limit_updates")

    @property
    def ownership(self) -> DataFrame:
        """The direct owner of each counterparty and holding company."""
        return self._read("counterparty_parents")

    @property
    def spot_checks(self) -> DataFrame:
        """Results of manual trade reviews by analysts."""
        return self._read("spot_checks")
