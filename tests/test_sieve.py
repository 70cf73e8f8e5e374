"""Tests that duplicate pre-filtering drops no rows and has no false negatives, even when saturated."""

import pytest

from tests.builders import to_multiset, make_df
from tradevet.operators import sieve


@pytest.fixture(params=[1, sieve.MAX_BLOCKS], ids=["overfull", "roomy"], autouse=True)
def filter_size(request, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", request.param)


def test_duplicate_key_is_never_classified_as_unique(cluster_like):
    keys = [None, None, *range(200), *range(1000)]
    df, other_keys_df = (
        make_df(cluster_like, zip(values), "key INT") for values in (keys, [500, 2000])
    )
    unique_keys, possible_duplicates = map(
        to_multiset, sieve.split_possible_duplicates(df, ["key"], other_keys_df)
    )
    assert unique_keys + possible_duplicates == to_multiset(keys)
    assert unique_keys and set(unique_keys).isdisjoint([None, 500, *range(200)])
