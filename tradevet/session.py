"""Spark session defaults for performance tuning. None of them affects query results.

Values already set by the deployment or the caller are never overridden.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Skew threshold: the maximum rows per key in one task before the key is split across tasks.
MAX_ROWS_PER_KEY = "spark.tradevet.maxRowsPerKey"

BATCH_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8000 bytes. Parsing all sixteen trade columns in one
    # stage can generate such a method, which runs six times slower. This limit makes Spark split
    # the generated code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let plans that start with the same cleaning stage reuse its compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep one writer open per output partition to avoid a sort in partitioned writes.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# For streams that keep state for every trade, which exhausts the heap long before it fills a disk.
ROCKSDB_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For RocksDB-backed streams that stop after processing their backlog. Changelog checkpointing is
# disabled because every restart would replay the changelog.
ROCKSDB_SNAPSHOT_DEFAULTS = ROCKSDB_STATE_DEFAULTS | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}

# For session windows. Merging sessions before the shuffle stops a hot key from overloading one
# task. State is short-lived and stays on the heap, as on-disk lookups slow down when sessions are
# evicted.
SESSION_WINDOW_DEFAULTS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed."""
    return int(spark.conf.get(MAX_ROWS_PER_KEY, "10000"))


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = BATCH_DEFAULTS
) -> list[str]:
    """Apply defaults for any unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults within a ``with`` block. Streams started in the block keep them after exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(app_name: str = "tradevet") -> SparkSession:
    """Get or create the SparkSession and apply the batch defaults."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    apply_defaults(spark)
    return spark
