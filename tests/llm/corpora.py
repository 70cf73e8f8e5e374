"""Test corpus builders and query plan assertions. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.builders import make_df

# Column names used internally by the operators, which may collide with a caller's input columns.
CONFLICTING_COLUMNS = (
    "document doc_key text_hash words count score start end spans bucket fingerprint component_id "
    "row node other shard slot rank piece offset digest payload finding _salt _other_doc_key"
).split()


def make_corpus(spark, rows, schema="doc_id LONG, text STRING"):
    """Create a DataFrame from ``rows`` and add every column in ``CONFLICTING_COLUMNS``."""
    return make_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    )


def random_text(seed, n_words, vocab_size=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def get_physical_plan(rows):
    return rows._jdf.queryExecution().sparkPlan().toString()


def assert_native(rows):
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "RDD")
        if node in get_physical_plan(rows)
    ]
    assert_no_cross_join(rows)


def assert_no_cross_join(rows):
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin")
        if node in get_physical_plan(rows)
    ]
