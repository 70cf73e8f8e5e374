"""Check that lookups match a plain join and salt hot keys when they cannot broadcast."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import to_multiset, make_df, spy_on_writes
from tradevet.operators import joins
from tradevet.session import MAX_ROWS_PER_KEY


def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 50 + 1
    )
    return spark.range(600, numPartitions=12).withColumn("key", key)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_like, how, null_safe):
    df = skewed(cluster_like)
    lookup_df = make_df(
        cluster_like, [(0, "hot"), (1, "cold"), (None, "null")], "key INT, name STRING"
    )
    salted_df = joins.lookup(df, lookup_df, ["key"], how, null_safe=null_safe)
    assert to_multiset(salted_df) == to_multiset(
        joins.join_on(df, lookup_df, ["key"], how, null_safe=null_safe)
    )


def test_hot_key_is_distributed_across_tasks(cluster_like):
    lookup_df = make_df(cluster_like, [(0, "hot")], "key BIGINT, name STRING")
    joined_df = joins.lookup(skewed(cluster_like), lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = to_multiset(joined_df.filter("name = 'hot'"), "task")
    assert sum(rows_per_task.values()) == 200
    assert max(rows_per_task.values()) < 120


def test_chained_lookup_plan_grows_linearly(cluster_like):
    keys = [f"key_{i}" for i in range(6)]
    df = cluster_like.range(10).withColumns(dict.fromkeys(keys, F.col("id")))
    lookup_df = make_df(cluster_like, [(1, "one")], "key BIGINT, name STRING")
    joined_df = joins.lookup_each(
        df, {key: lookup_df.toDF(key, f"name_of_{key}") for key in keys}
    )
    assert (
        joined_df._jdf.queryExecution().analyzed().collectLeaves().size()
        == 1 + 3 * len(keys)
    )


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert joins.fits_broadcast_threshold(spark.range(1000))
    assert not joins.fits_broadcast_threshold(spark.range(10**9))


def test_small_aggregate_of_large_table_is_measured_and_broadcast(spark):
    counts_df = spark.range(5_000_000).groupBy((F.col("id") % 2).alias("key")).count()
    assert not joins.fits_broadcast_threshold(counts_df)
    joined_df = joins.lookup(skewed(spark), counts_df, ["key"], "inner")
    assert (
        "hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert set(to_multiset(joined_df, "count")) == {2_500_000}


def test_as_of_lookup_returns_effective_version(cluster_like):
    versions = [
        ("a", date(2025, 1, 31), date(2025, 2, 1), 1),
        ("a", date(2025, 2, 1), date(2025, 4, 15), 2),
        ("a", date(2025, 6, 10), None, 3),
        ("b", date(1900, 1, 1), date(2025, 7, 1), 4),
        ("b", date.max, None, 5),
    ]
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(240)] + [
        date.max,
        date.min,
        None,
    ]
    input_rows = [(key, day) for key in ("a", "b", "c", None) for day in days]

    def get_effective_version(key, day):
        for version_key, start, end, version in versions:
            if (
                version_key == key
                and day
                and start <= day
                and (end is None or day < end)
            ):
                return version
        return None

    joined_df = joins.lookup_as_of(
        make_df(cluster_like, input_rows, "key STRING, day DATE"),
        make_df(
            cluster_like,
            versions,
            "key STRING, valid_from DATE, valid_to DATE, version INT",
        ),
        "key",
        "day",
    )
    assert to_multiset(joined_df, "key", "day", "version") == to_multiset(
        [(*row, get_effective_version(*row)) for row in input_rows]
    )


def test_only_derived_tables_are_materialised_above_broadcast_threshold(
    cluster_like, tmp_path
):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set(MAX_ROWS_PER_KEY, "5")
    session.range(40).toDF("key").write.parquet(str(tmp_path / "table"))
    source_df = session.read.parquet(str(tmp_path / "table")).filter("key < 30")
    projected_df = source_df.withColumn("count", F.lit(1))
    derived_df = source_df.groupBy("key").count()
    for lookup_df, expected_writes in [(projected_df, 0), (derived_df, 1)]:
        writes = []
        with spy_on_writes(writes.append):
            salted_df = joins.lookup(skewed(session), lookup_df, ["key"])
        assert (
            len(writes) == expected_writes
            and "_salt" in salted_df._jdf.queryExecution().toString()
        )
        assert to_multiset(salted_df) == to_multiset(
            joins.join_on(skewed(session), lookup_df, ["key"])
        )


def test_exploded_table_with_underestimated_size_is_not_broadcast(spark):
    key_array = F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999)
    lookup_df = spark.range(600).select(F.explode(key_array).alias("key"))
    assert joins.fits_broadcast_threshold(lookup_df)
    joined_df = joins.lookup(
        skewed(spark), lookup_df.withColumn("found", F.lit(True)), ["key"]
    )
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(joined_df, "found") == {True: 400, None: 200}
