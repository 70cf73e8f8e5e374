"""Compare the distributed ordering operators with Python reference implementations."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import to_multiset, make_df
from tradevet.operators.ordering import (
    Running,
    exact_quantiles,
    first_per_key,
    mark_first,
    with_global_row_number,
    with_preceding_aggregates,
)
from tradevet.session import MAX_ROWS_PER_KEY

SCHEMA = "key STRING, place INT, value BIGINT"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)
    keys = ["hot"] * 30 + [None] * 15 + list("abcdefghijklmno")
    values = [None, *range(-20, 20)]
    return [(rng.choice(keys), position, rng.choice(values)) for position in range(500)]


@pytest.fixture(scope="module", params=[1, 16])
def rows(request, spark, records):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set(MAX_ROWS_PER_KEY, 8)
    return make_df(session, random.Random(6).sample(records, len(records)), SCHEMA)


def get_non_null_values(records, key):
    return [
        value
        for record_key, _, value in records
        if record_key == key and value is not None
    ]


def test_running_aggregates_cover_all_preceding_rows_in_group(rows, records):
    expected = []
    for key, position, _ in records:
        preceding = get_non_null_values(records[:position], key)
        expected.append(
            (
                position,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    aggregates = {
        "sum": Running.sum("value"),
        "min": Running.min("value"),
        "max": Running.max("value"),
    }
    result_df = with_preceding_aggregates(rows, ["key"], ["place"], **aggregates)
    assert to_multiset(result_df, "place", *aggregates) == to_multiset(expected)


def test_global_row_numbers_are_consecutive_and_follow_sort_order(rows, records):
    numbered_df = with_global_row_number(rows, [F.desc("place")], "number", after=10)
    assert to_multiset(numbered_df, "number", "place") == to_multiset(
        [(510 - position, position) for _, position, _ in records]
    )


def test_quantiles_are_exact(rows, records):
    quantiles = {"median": Fraction(1, 2), "high": Fraction(99, 100)}
    values_by_key = {
        key: sorted(get_non_null_values(records, key)) for key, _, _ in records
    }
    expected = [
        (
            key,
            len(values),
            *[values[math.ceil(len(values) * q) - 1] for q in quantiles.values()],
        )
        for key, values in values_by_key.items()
    ]
    assert to_multiset(
        exact_quantiles(rows, ["key"], "value", quantiles)
    ) == to_multiset(expected)


def test_mark_first_flags_exactly_one_row_per_key_on_ties(rows, records):
    marked_df = mark_first(rows.union(rows), ["key"], ["place"], "is_first")
    first_positions = {key: position for key, position, _ in reversed(records)}
    assert to_multiset(marked_df.filter("is_first"), "key", "place") == to_multiset(
        list(first_positions.items())
    )
    assert marked_df.count() == 2 * len(records)


def test_hot_key_is_reduced_before_shuffle(spark, records):
    first_df = first_per_key(make_df(spark, records, SCHEMA), ["key"], ["place"])
    plan = first_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("1, Partial")
