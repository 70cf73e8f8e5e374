"""Tests for fuzzy ID matching against a brute-force pairwise comparison."""

import itertools
import random

from tests.builders import to_multiset, make_df
from tradevet.operators.spelling import find_closest_ids


def edit_distance(source, target):
    source, target = (
        [c.upper() if c.isascii() else c for c in text] for text in (source, target)
    )
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_find_closest_ids_matches_brute_force(spark):
    alphabet = "aAb\xe9\xc9\U0001f4b6"
    words = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    known_ids = random.Random(8).sample(words[1:], 60) + ["b"]
    unknown_ids = sorted(set(words) - set(known_ids)) + ["a" * 5, "a" * 3000]
    expected = []
    for unknown_id in unknown_ids:
        distances = {
            candidate: edit_distance(unknown_id, candidate) for candidate in known_ids
        }
        min_distance = min(distances.values())
        closest_ids = [
            candidate
            for candidate, distance in distances.items()
            if distance == min_distance
        ]
        if min_distance <= 1:
            expected.append(
                (unknown_id, min(closest_ids), min_distance, len(closest_ids))
            )
    unknown_df, known_df = (
        make_df(spark, zip(set(ids)), "id STRING") for ids in (unknown_ids, known_ids)
    )
    assert to_multiset(find_closest_ids(unknown_df, known_df, "id")) == to_multiset(
        expected
    )
