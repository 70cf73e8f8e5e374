"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest

from tests.builders import to_multiset
from tests.llm.corpora import CONFLICTING_COLUMNS, make_corpus, random_text
from tradevet.llm import batches, substrings
from tradevet.llm.substrings import remove_duplicate_substrings


def reference_substring_dedup(documents, window):
    seen, rows = set(), []
    for doc_id, text in sorted(documents):
        words, removed_indices = text.split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        rows.append((doc_id, " ".join(remaining_words), len(removed_indices)))
    return to_multiset(rows)


def random_overlapping_documents(seed):
    rng = random.Random(seed)
    passages = [random_text(i, 45).split() for i in range(4)]

    def random_segment():
        start = rng.randrange(25)
        random_words = random_text(
            rng.random(), rng.randrange(30), rng.choice([1, 2, 1000])
        ).split()
        return rng.choice(
            [random_words, rng.choice(passages)[start : start + rng.randint(15, 30)]]
        )

    ids = rng.sample(range(-200, 200), 120)
    return [
        (
            i,
            " ".join(
                word for _ in range(rng.randrange(8)) for word in random_segment()
            ),
        )
        for i in ids
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 1 << 20), (20, 300), (3, 2000), (1, 2000)]
)
def test_matches_reference_implementation(
    cluster_like, monkeypatch, window, bucket_bytes
):
    monkeypatch.setattr(batches, "RUN_BYTES", 250)
    monkeypatch.setattr(substrings, "LOAD_BYTES", 1000)
    documents = random_overlapping_documents(window)
    deduped_df = remove_duplicate_substrings(
        make_corpus(cluster_like, documents), window, bucket_bytes
    )
    assert to_multiset(
        deduped_df, "doc_id", "text", "n_removed"
    ) == reference_substring_dedup(documents, window)


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_mix", lambda left, right: (left ^ right) & 3)
    documents = random_overlapping_documents(7)
    deduped_df = remove_duplicate_substrings(
        make_corpus(spark, documents), bucket_bytes=500
    )
    assert to_multiset(
        deduped_df, "doc_id", "text", "n_removed"
    ) == reference_substring_dedup(documents, 20)


def test_finds_all_duplicates_when_skew_markers_collide(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_MARKS", 7)
    skewed_documents = [
        (n, f"{random_text(n, 8)} {random_text(0, 14)} {random_text(n + 0.5, 8)}")
        for n in range(1000, 1300)
    ]
    documents = random_overlapping_documents(8) + skewed_documents
    deduped_df = remove_duplicate_substrings(
        make_corpus(spark, documents), bucket_bytes=1000
    )
    assert to_multiset(
        deduped_df, "doc_id", "text", "n_removed"
    ) == reference_substring_dedup(documents, 20)


def test_partitioner_rebalances_buckets_skewed_by_common_phrase():
    texts = [
        f"{random_text(n, 8)} {random_text(0, 14)} {random_text(-n - 0.5, 8)}".encode()
        for n in range(1, 2000)
    ]
    ids = range(len(texts))
    batch = pa.record_batch({"doc_key": ids, "text_hash": ids, "text": texts})

    def get_bucket_sizes(**options):
        (bucket_stats,) = substrings._SuperKmerPartitioner(20, 200, **options).weigh(
            [batch]
        )
        return bucket_stats["bucket"].to_numpy(), bucket_stats["bytes"].to_numpy()

    buckets, sizes = get_bucket_sizes()
    assert sizes.max() > 20 * sizes.mean()
    _, rebalanced_sizes = get_bucket_sizes(crowded=buckets[sizes > 3 * sizes.mean()])
    assert rebalanced_sizes.max() < 2 * rebalanced_sizes.mean()


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    rows = [(1, " a b c\n"), (1, " a b c\n"), (2, "X\n\na\tb\x0bc  y\nz a b c ")]
    rows += [(3, "A b c a\xa0b c"), (4, None), (5, ""), (6, "a b c"), (None, "a b c d")]
    rows += [(7, "p q r"), (7, "p q r ")]
    deduped_df = remove_duplicate_substrings(
        make_corpus(spark, rows).withColumnRenamed("words", "n_removed"), window=3
    )
    results = to_multiset(
        deduped_df.filter("doc_id IS DISTINCT FROM 7"), "doc_id", "text", "n_removed"
    )
    unchanged = [(doc_id, text, 0) for doc_id, text in rows if doc_id in (1, 3, 4, 5)]
    assert results == to_multiset(
        [*unchanged, (2, "X\n\ny\nz", 6), (6, "", 3), (None, "d", 3)]
    )
    assert to_multiset(deduped_df.filter("doc_id = 7"), "n_removed") == to_multiset(
        [0, 3]
    )
    row = deduped_df.filter("doc_id = 2").first()
    assert row.removed == [(1, 4), (6, 9)] and row[CONFLICTING_COLUMNS[0]] == "theirs"


def test_very_long_documents(spark):
    text = random_text(1, 400_000)
    deduped_df = remove_duplicate_substrings(
        make_corpus(spark, [(1, text), (2, f"new {text}"), (3, "again " * 500_000)])
    )
    assert to_multiset(deduped_df, "text", "n_removed") == to_multiset(
        [(text, 0), ("new", 400_000), ("again", 499_999)]
    )


def test_handles_empty_corpus_and_null_text(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()
    assert to_multiset(
        remove_duplicate_substrings(make_corpus(spark, [(1, None)])),
        "text",
        "n_removed",
    ) == to_multiset([(None, 0)])
