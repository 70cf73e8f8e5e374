"""Test SimHash grouping against a brute-force reference with pairwise fingerprint comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.builders import to_multiset, make_df
from tests.llm.corpora import make_corpus, random_text
from tradevet.llm import batches
from tradevet.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


@pytest.fixture(scope="module")
def documents():
    base_text = random_text(1, 300)
    rows = [
        (100 - suffix_len, f"{base_text} {random_text(2, suffix_len)}")
        for suffix_len in range(0, 40, 2)
    ]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One\x0btwo"), (5, "one  TWO")]
    rows += [(6, "one\xa0two")]
    return rows + [
        (7, "É a b c"),
        (8, "é a b c"),
        (8, "x"),
        (8, "x"),
        (None, "y"),
        (None, "x"),
    ]


def test_groups_match_reference_connected_components(spark, documents, monkeypatch):
    monkeypatch.setattr(batches, "RUN_BYTES", 200)
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in documents
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(value):
        return min(
            (i for i, other in doc_fingerprints if other in components[value] and i),
            default=None,
        )

    expected = [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in doc_fingerprints
    ]
    assert to_multiset(
        near_duplicate_groups(make_corpus(spark, documents))
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(cluster_like):
    long_text = random_text(5, 400_000)
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (2, "other"),
        (None, "a b"),
        (None, "alone"),
    ]
    rows += [(9, long_text), (8, f"{long_text} more"), (7, None), (6, "")]
    deduped_df = drop_near_duplicates(make_corpus(cluster_like, rows))
    assert deduped_df.columns == make_corpus(cluster_like, []).columns
    assert to_multiset(
        deduped_df.selectExpr("doc_id", "right(text, 4)")
    ) == to_multiset([(2, "A B"), (2, "ther"), (None, "lone"), (8, "more"), (6, "")])


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 999), (2, 4), (2, 1), (3, 4), (1, 2)]
)
def test_skewed_buckets_preserve_connected_components(spark, max_distance, max_bucket):
    rng = random.Random(max_bucket)
    fingerprints = set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        variable_bits = [0, 63, *rng.sample(range(1, 63), 14)]
        bit_flips = (rng.sample(variable_bits, rng.randint(1, 7)) for _ in range(90))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint LONG")
    edges = hamming_links(fingerprints_df, max_distance, max_bucket).collect()
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).isEmpty()
