"""Compare gap detection in trade ID sequences with a Python reference implementation."""

import random
from itertools import pairwise

from tests.builders import to_multiset, make_df
from tradevet.operators.profiling import sequence_gaps


def test_detects_gaps_within_and_across_id_blocks(cluster_like):
    id_numbers = {0, *range(62, 200), 255, 257, 320, 10**18 - 1}
    id_numbers |= set(random.Random(1).sample(range(1000, 2000), 700))
    ids = [f"TRD-{number}" for number in id_numbers] + [
        " TRD-000062\n",
        "trd-1",
        "TRD-",
        None,
    ]
    gaps_df = sequence_gaps(
        make_df(cluster_like, zip([*ids, "TRD-" + "1" * 19]), "trade_id STRING")
    )
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(id_numbers)) if b - a > 1
    ]
    assert to_multiset(gaps_df) == to_multiset(expected)
