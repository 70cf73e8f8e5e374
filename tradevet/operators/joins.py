"""Joins that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.functions.logic import all_of, null_to_false
from tradevet.session import get_max_rows_per_key
from tradevet.sources.files import COMPACT_CODEC
from tradevet.sources.scratch import materialise

# A key outside the most frequent 100,000 holds under 0.001% of the rows and needs no salting.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 20_000
# Short keys take a few bytes each on disk, but about a hundred in a broadcast table.
MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for the table; for file sources, this is the size on disk."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_simple_scan(table: DataFrame) -> bool:
    """Return whether the plan only scans, filters and projects stored or literal rows."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def fits_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(table) <= _broadcast_threshold(table.sparkSession)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast by both size and row count."""
    return fits_broadcast_threshold(table) and table.count() <= MAX_BROADCAST_ROWS


def _is_exploded(table: DataFrame) -> bool:
    plan = table._jdf.queryExecution().optimizedPlan().treeString()
    return re.search(r"^[ :+-]*Generate ", plan, re.MULTILINE) is not None


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns, keeping the left side's keys.

    With ``null_safe``, null matches null. ``condition`` is an additional join predicate.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    keys_match = all_of(
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    same_keys_as: DataFrame | None = None,
) -> DataFrame:
    """Join rows with skewed keys to a lookup table with few rows per key; see :func:`join_on`.

    A table within the broadcast threshold is broadcast, so the rows are not shuffled. Otherwise,
    each hot key is salted across several tasks and its table rows are replicated for each salt.
    Hot keys are detected by counting the keys of ``rows``, or of ``same_keys_as`` if given.
    """
    options = {"null_safe": null_safe, "condition": condition}
    threshold = _broadcast_threshold(rows.sparkSession)
    is_exploded = _is_exploded(table)
    needs_actual_size = threshold >= 0 and (
        is_exploded or estimate_size_bytes(table) > threshold
    )
    if needs_actual_size and not is_simple_scan(table):
        # Spark estimates an aggregate or explode to be as large as its input. Materialise the
        # table to get its actual size.
        table = materialise(table)
    can_broadcast = is_broadcastable if is_exploded else fits_broadcast_threshold
    if can_broadcast(table):
        return join_on(rows, F.broadcast(table), keys, how, **options)

    key_hash = F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    salt_counts = _hot_key_salt_counts(
        rows if same_keys_as is None else same_keys_as, key_hash
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts), key_hash == F.col("_hot_key"), "left"
        )
        salted = joined.select(*df.columns, salt.alias("_salt"))
        return salted.withColumn("_salt", F.xxhash64(key_hash, "_salt"))

    # Salting by input partition also spreads exact duplicates, and does not depend on row order.
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.spark_partition_id() % num_salts)
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if is_exploded:
        replicated_table = replicated_table.hint("merge")
    return join_on(
        salted_rows, replicated_table, ["_salt", *keys], how, **options
    ).drop("_salt")


def lookup_each(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply one left :func:`lookup` per key column, each against a table with one row per key.

    Hot keys are always counted on the input rows. Counting them on the previous lookup's result
    would recompute that lookup, and the plan would triple in size with every table.
    """
    joined = rows
    for key, table in tables.items():
        joined = lookup(joined, table, [key], same_keys_as=rows)
    return joined


def lookup_each_partial_broadcast(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Like :func:`lookup_each`, but avoid most of the shuffle if one table is too big to broadcast.

    That table's most frequently referenced keys are broadcast, and only the rows with rarer keys
    are shuffled. ``rows`` is scanned several times, so it should be backed by files.
    """
    largest_table_key = max(tables, key=lambda key: estimate_size_bytes(tables[key]))
    joined = _lookup_partial_broadcast(
        rows, tables[largest_table_key], largest_table_key
    )
    for key, table in tables.items():
        if key != largest_table_key:
            joined = lookup(joined, table, [key], same_keys_as=rows)
    added_columns = [
        name for key, table in tables.items() for name in table.columns if name != key
    ]
    return joined.select(*rows.columns, *added_columns)


def _lookup_partial_broadcast(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    spark = rows.sparkSession
    threshold = _broadcast_threshold(spark)
    size = estimate_size_bytes(table)
    row_budget = table.count() * threshold // size if 0 < threshold < size else 0
    if not row_budget:
        return lookup(rows, table, [key])
    key_counts = rows.groupBy(key).agg(F.count("*").alias("_uses"))
    top_keys = key_counts.orderBy(F.desc("_uses"), key).limit(
        min(row_budget, MAX_BROADCAST_ROWS)
    )
    top_entries = materialise(join_on(top_keys, table, [key]))
    matched = join_on(
        rows, F.broadcast(top_entries.drop("_uses")), [key], "inner", null_safe=True
    )
    remaining = join_on(
        rows, F.broadcast(top_entries.select(key)), [key], "anti", null_safe=True
    )
    # No remaining key has more rows than the least frequent broadcast key.
    may_be_skewed = top_entries.filter(
        F.col("_uses") <= get_max_rows_per_key(spark)
    ).isEmpty()
    return matched.unionByName(
        (lookup if may_be_skewed else join_on)(remaining, table, [key])
    )


def flag_matching_keys(
    rows: DataFrame, table: DataFrame, key: str, flag: str
) -> DataFrame:
    """Set ``flag`` on rows whose key exists in a table with one row per key. Nulls never match.

    If the table is too large to broadcast, the unmatched keys are broadcast instead, so the rows
    are read twice but not shuffled. Falls back to :func:`lookup` if those are also too large.
    """
    table_keys = table.select(key, F.lit(True).alias(flag))
    if _broadcast_threshold(rows.sparkSession) >= 0 and not fits_broadcast_threshold(
        table_keys
    ):
        unmatched = materialise(
            join_on(rows.select(key).distinct(), table_keys, [key], "anti"),
            COMPACT_CODEC,
        )
        if is_broadcastable(unmatched):
            flagged = join_on(
                rows, F.broadcast(unmatched.withColumn(flag, F.lit(False))), [key]
            )
            return flagged.withColumn(flag, F.coalesce(flag, F.col(key).isNotNull()))
    return lookup(rows, table_keys, [key]).withColumn(flag, null_to_false(F.col(flag)))


def _hot_key_salt_counts(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of each hot key, limited to ``MAX_HOT_KEYS`` rows."""
    num_tasks = F.ceil(F.count("*") / get_max_rows_per_key(rows.sparkSession))
    return (
        rows.groupBy(key_hash.alias("_hot_key"))
        .agg(F.least(num_tasks, F.lit(MAX_SALTS)).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )


def _month_number(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)


def lookup_as_of(
    rows: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """As-of join each row to the version of its key valid on ``date_column``, or nulls if none.

    A key's versions run from ``valid_from`` to ``valid_to`` (exclusive; null if open) and must not
    overlap. Versions lasting up to a year are exploded into monthly buckets, so a row is compared
    with at most 31 of them. Longer versions are few per key and are not bucketed, so a far-future
    sentinel date adds no cost.
    """
    columns = [name for name in versions.columns if name != key]
    is_short = null_to_false(F.datediff("valid_to", "valid_from") <= 366)
    months = F.sequence(_month_number("valid_from"), _month_number("valid_to"))
    short_versions = versions.filter(is_short).select(
        key, F.explode(months).alias("_month"), F.struct(*columns).alias("_short")
    )
    long_versions = versions.filter(~is_short).select(
        key, F.struct(*columns).alias("_long")
    )

    def is_effective(version: str) -> Column:
        is_expired = null_to_false(F.col(f"{version}.valid_to") <= F.col(date_column))
        return (F.col(f"{version}.valid_from") <= F.col(date_column)) & ~is_expired

    bucketed = rows.withColumn("_month", _month_number(date_column))
    joined = lookup(
        bucketed, short_versions, [key, "_month"], condition=is_effective("_short")
    )
    joined = lookup(
        joined, long_versions, [key], condition=is_effective("_long"), same_keys_as=rows
    )
    with_version = joined.withColumn("_version", F.coalesce("_short", "_long"))
    return with_version.select(*rows.columns, "_version.*")
