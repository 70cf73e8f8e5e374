"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

from tests.builders import to_multiset, make_df, spy_on_writes
from tests.llm.corpora import assert_native, make_corpus, random_text
from tradevet.llm import decontamination
from tradevet.llm.decontamination import measure_contamination, decontaminate

ITEMS_SCHEMA = "item_id LONG, text STRING"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(documents, items):
    rows = []
    for doc_id, text in documents:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_text in items:
            item_words = split_words(item_text)
            n = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[i : i + n])
                for i in range(len(item_words) - n + 1)
                if n
            }
            for start in range(len(words) - n + 1):
                if tuple(words[start : start + n]) in ngrams:
                    hit_positions.update(range(start, start + n))
                    item_ids.add(item_id)
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                ",".join(sorted(map(str, item_ids - {None}))),
            )
        )
    return to_multiset(rows)


def run_contamination(spark, documents, items):
    result_df = measure_contamination(
        make_corpus(spark, documents), make_corpus(spark, items, ITEMS_SCHEMA)
    )
    assert_native(result_df)
    return to_multiset(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "array_join(item_ids, ',')")
    )


def test_edge_cases_match_reference(spark):
    item_words = random_text(1, 14).split()
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[2:])),
        (10, "Éa b"),
        (3, "ΟΔΟΣ Α"),
        (4, "?!"),
    ]
    items += [(5, None), (None, "nameless item"), (6, "solo")]
    documents = [
        (1, ", ".join(item_words[:10]).upper()),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[4:] + item_words[:4])),
        (4, " ".join(["x", *item_words, "y", *item_words[1:11]])),
        (5, "éa b"),
        (6, "ÉA_B\x00ΟΔΟΣ.Α"),
        (7, None),
        (8, ""),
        (None, "A nameless item, solo"),
        (9, "solos"),
        (9, "solo"),
        (9, "solo"),
        (10, f"{random_text(2, 120_000)} {' '.join(item_words)}"),
    ]
    with spy_on_writes(assert_native):
        actual = run_contamination(spark, documents, items)
    assert actual == reference_contamination(documents, items)
    assert {(1, 10, 10, "9"), (2, 9, 0, ""), (4, 26, 24, "10,9"), (5, 2, 0, "")} <= set(
        actual
    )


def test_repetitive_benchmark_over_broadcast_limit_matches_reference(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 70)
    monkeypatch.setattr(decontamination, "SECTION_WORDS", 7)
    rng = random.Random(3)
    items = [
        (item_id, random_text(item_id, rng.randint(4, 16), 2)) for item_id in range(12)
    ]
    documents = [
        (doc_id, random_text(-doc_id, rng.randint(0, 40), 2))
        for doc_id in range(100, 160)
    ]
    assert run_contamination(cluster_like, documents, items) == reference_contamination(
        documents, items
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = make_corpus(
        spark, [(1, "a leak here"), (1, "clean"), (None, None), (None, None)]
    )
    clean_df = decontaminate(docs_df, make_df(spark, [(1, "Leak")], ITEMS_SCHEMA))
    assert to_multiset(clean_df) == to_multiset(
        docs_df.filter("text IS DISTINCT FROM 'a leak here'")
    )


def test_empty_tables(spark):
    assert run_contamination(spark, [(1, "a b")], []) == to_multiset([(1, 2, 0, "")])
    assert not run_contamination(spark, [], [(1, "a b")])
