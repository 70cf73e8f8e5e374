"""Test multi-index hashing against brute-force search over binary codes and vectors."""

import math

import numpy as np
import pytest

from tests.builders import to_multiset, spy_on_writes
from tests.llm.corpora import assert_no_cross_join, make_corpus
from tradevet.llm import queries
from tradevet.llm.neighbours import (
    SubstringTables,
    build_index,
    exact_search,
    recall,
    search,
)

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


@pytest.mark.parametrize("radius", [0, 1, 7, 8, 9, 30, 61, 128])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    query_bits = rng.random(128) < 0.5
    bits = query_bits ^ (rng.random((2000, 128)) < rng.random((2000, 1)))
    matches = SubstringTables(np.packbits(bits, axis=1)).within(
        np.packbits(query_bits), lambda _: radius
    )
    assert (
        matches.tolist()
        == np.flatnonzero((bits != query_bits).sum(axis=1) <= radius).tolist()
    )


def gaussian_vectors(random):
    return random.normal(size=(3000, 64))


def clustered_vectors(random):
    centroids = np.repeat(random.normal(size=(60, 200)), 50, axis=0)
    return centroids + random.normal(size=centroids.shape) / 3


def varying_norm_vectors(random):
    return (random.normal(size=(3000, 5)) + 0.5) * random.lognormal(size=(3000, 1))


@pytest.mark.parametrize(
    "shape", [gaussian_vectors, clustered_vectors, varying_norm_vectors]
)
def test_recall_against_brute_force_inner_product(cluster_like, shape):
    vectors = shape(np.random.default_rng(0)).astype(np.float32).astype(np.float64)
    vectors_df = make_corpus(cluster_like, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    with spy_on_writes(assert_no_cross_join):
        index = build_index(vectors_df, sample_rows=1000)
        result_df = search(
            index, vectors_df.filter("vec_id % 30 = 0"), 10, shard_rows=1600
        )
    assert_no_cross_join(result_df)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 30)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    rows = result_df.collect()
    assert len(rows) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in rows}) >= 0.95 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], 1e-12)
        for row in rows
    )


def test_handles_ties_fewer_than_k_results_and_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (3, [9, 9]),
        (4, [-1]),
    ]
    rows += [(None, [1])]
    rows += [
        (6, None),
        (7, []),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [math.nan, 1]),
        (11, [math.inf]),
    ]
    vectors_df = make_corpus(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id > 5")
    expected = to_multiset([(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)])
    assert to_multiset(search(build_index(vectors_df), queries_df, 20)) == expected
    assert to_multiset(exact_search(vectors_df, queries_df, 20)) == expected


def test_duplicate_vectors_are_ranked_by_id(spark):
    vector = np.random.default_rng(0).normal(size=37).tolist()
    vectors_df = make_corpus(
        spark, [(vec_id, vector) for vec_id in range(300)], VECTORS_SCHEMA
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 2"), 3, shard_rows=70
    )
    assert to_multiset(result_df, "rank", "vec_id") == to_multiset(
        [(1, 0), (2, 1), (3, 3)]
    )


def test_empty_tables(spark):
    empty_df = make_corpus(spark, [], VECTORS_SCHEMA)
    single_row_df = make_corpus(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA)
    assert search(build_index(empty_df), single_row_df, 5).isEmpty()
    assert search(build_index(single_row_df), empty_df, 5).isEmpty()


def test_nearest_embeddings_meets_recall_target(spark, medium_tables):
    vectors_df = queries.read_table(spark, medium_tables, "embeddings")
    exact_df = exact_search(vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20)
    assert (
        0.95 <= recall(queries.nearest_embeddings(spark, medium_tables), exact_df) <= 1
    )
