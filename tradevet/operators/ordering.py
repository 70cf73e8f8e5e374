"""Ranks, running totals and quantiles over groups that may be too large for one task.

A plain window sends a whole group to one task. These operators handle skew by either reducing each
group before the shuffle or range-partitioning it and combining the partial aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradevet.operators.joins import join_on, lookup
from tradevet.session import get_max_rows_per_key
from tradevet.sources.files import COMPACT_CODEC
from tradevet.sources.scratch import materialise

Order = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the keys for use as a leading sort key, which speeds up sorting ids with a common prefix."""
    return F.xxhash64(F.lit(0), *keys)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the row number filter within each input partition before the shuffle, so a hot
    key shuffles at most ``n`` rows per partition.
    """
    window = Window.partitionBy(_group_hash(keys), *keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null keys are treated as equal."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def _transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Apply ``transform_small`` to groups that fit in one task and ``transform_large`` to the rest."""
    group_sizes = rows.groupBy(_group_hash(keys).alias("_hash")).count()
    is_hot = F.col("count") > get_max_rows_per_key(rows.sparkSession)
    hot_hashes = materialise(group_sizes.filter(is_hot).select("_hash"))
    if hot_hashes.isEmpty():
        return transform_small(rows)
    hashed = rows.withColumn("_hash", _group_hash(keys))
    small_groups, large_groups = (
        lookup(hashed, hot_hashes, ["_hash"], how).drop("_hash")
        for how in ("anti", "semi")
    )
    return transform_small(small_groups).unionByName(transform_large(large_groups))


def mark_first(
    rows: DataFrame, keys: Sequence[str], order: Order, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for the first row of each key.

    Hot keys are ranked in two stages, starting within each input partition. Only the first row from
    each partition is then shuffled to a single task; the other rows stay distributed.
    """

    def is_first(*salt_cols: Column) -> Column:
        window = Window.partitionBy(_group_hash(keys), *keys, *salt_cols).orderBy(
            *order
        )
        return F.row_number().over(window) == 1

    def mark_in_two_stages(df: DataFrame) -> DataFrame:
        partition_id = F.col("_heat")
        is_local_first = F.col("_won_heat")
        return (
            df.withColumn("_heat", F.spark_partition_id())
            .withColumn("_won_heat", is_first(partition_id))
            .withColumn(
                flag_col,
                is_local_first & is_first(F.when(~is_local_first, partition_id)),
            )
            .drop("_heat", "_won_heat")
        )

    return _transform_by_group_size(
        rows, keys, lambda df: df.withColumn(flag_col, is_first()), mark_in_two_stages
    )


def with_global_row_number(
    rows: DataFrame, order: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, starting at ``after + 1``.

    Each range partition is numbered independently and offset by the row count of earlier ones.
    Range boundaries are sampled, so the partitions are materialised before anything depends on them.
    """
    partitioned = materialise(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        COMPACT_CODEC,
    )
    # One row per shuffle partition, regardless of data size.
    sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_row").alias("start")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets = sizes.select(
        "_range", (rows_before - F.col("start") + after + 1).alias("_shift")
    )
    row_number = (F.col("_row") + F.col("_shift")).alias(output_col)
    return partitioned.join(F.broadcast(offsets), "_range").select(
        row_number, *rows.columns
    )


@dataclass(frozen=True, eq=False)
class Running:
    """A running aggregate that can be computed per partition and then merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> "Running":
        """Create a running sum, which is 0 if there are no values."""
        return cls(
            value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
        )

    @classmethod
    def max(cls, value: Column | str) -> "Running":
        """Create a running maximum, which is null if there are no values."""
        return cls(value, F.max, F.greatest)

    @classmethod
    def min(cls, value: Column | str) -> "Running":
        """Create a running minimum, which is null if there are no values."""
        return cls(value, F.min, F.least)


def with_preceding_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: Running
) -> DataFrame:
    """Add a column for each measure, aggregated over the preceding rows in the group.

    Equivalent to a window from the start of the group to the previous row, but large groups are
    range-partitioned and processed in parallel. ``order`` should be unique within a group, as tied
    rows cannot be split across partitions. Without keys, all rows form one group.
    """
    group_cols = ["_group", *keys]

    def add_local_aggregates(df: DataFrame, *range_cols: str) -> DataFrame:
        window = _preceding_frame(
            Window.partitionBy(*group_cols, *range_cols).orderBy(*order)
        )
        return df.withColumns(
            {
                name: measure.aggregate(measure.value).over(window)
                for name, measure in measures.items()
            }
        )

    def merge_aggregates(
        df: DataFrame, get_prefix: Callable[[str], Column]
    ) -> DataFrame:
        totals = [
            measure.combine(F.col(name), get_prefix(name))
            for name, measure in measures.items()
        ]
        return df.select(*rows.columns, *totals).toDF(*rows.columns, *measures)

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        return merge_aggregates(add_local_aggregates(df), lambda _: F.lit(None))

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        partitioned = df.repartitionByRange(*group_cols, *order)
        ranges = materialise(partitioned.withColumn("_range", F.spark_partition_id()))
        prefixes = F.broadcast(_range_prefix_aggregates(ranges, group_cols, measures))
        joined = join_on(
            add_local_aggregates(ranges, "_range"),
            prefixes,
            ["_range", *group_cols],
            null_safe=True,
        )
        return merge_aggregates(joined, lambda name: F.col(f"_carried_{name}"))

    hashed = materialise(rows.withColumn("_group", _group_hash(keys)))
    return _transform_by_group_size(
        hashed, ["_group"], aggregate_small_groups, aggregate_large_groups
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_prefix_aggregates(
    ranges: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Running]
) -> DataFrame:
    """For each range partition, aggregate the same group's rows from earlier partitions.

    Only the first group in a partition can have started in an earlier one, so the result has at
    most one row per shuffle partition.
    """
    bounds = ranges.groupBy("_range").agg(
        F.min("_group").alias("_lo"), F.max("_group").alias("_hi")
    )
    partial_aggregates = (
        ranges.join(F.broadcast(bounds), "_range")
        .filter(F.col("_group").isin(F.col("_lo"), F.col("_hi")))
        .groupBy("_range", *group_cols)
        .agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    window = _preceding_frame(Window.partitionBy(*group_cols).orderBy("_range"))
    prefixes = partial_aggregates.select(
        "_range",
        *group_cols,
        F.count("*").over(window).alias("_earlier_pieces"),
        *[
            measure.aggregate(name).over(window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ],
    )
    return prefixes.filter(F.col("_earlier_pieces") > 0).drop("_earlier_pieces")


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact discrete quantiles per group.

    Each quantile is the smallest value with at least the given fraction of values at or below it.
    Nulls are ignored; ``value_count`` counts the non-null values, weighted by the ``weight`` column
    if given. Only a histogram is sorted, so no task has to hold all of a group's values.
    """
    counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
    )
    histogram = with_preceding_aggregates(
        counts, keys, [value_col], _below=Running.sum("_count")
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_count").alias("value_count"))
    cumulative_count = F.col("_below") + F.col("_count")

    def compute_quantile(fraction: Fraction) -> Column:
        reaches_rank = (
            cumulative_count * fraction.denominator
            >= F.col("value_count") * fraction.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return (
        lookup(histogram, group_sizes, keys, null_safe=True)
        .groupBy(*keys, "value_count")
        .agg(
            *[
                compute_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ]
        )
    )
