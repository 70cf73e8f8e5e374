"""Test that sharding co-locates linked documents, keeps shards balanced and loses no rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pyarrow.parquet as pq

from tests.builders import make_df, spy_on_writes
from tests.llm.corpora import assert_native, make_corpus
from tradevet.llm.sharding import (
    assign_shards,
    link_by_pairs,
    compute_move_quotas,
    link_by_column,
    write_shards,
)


def validate_shards(sharded_df, n_rows, n_shards):
    rows = sharded_df.collect()
    expected_positions = [divmod(i, n_shards) for i in range(n_rows)]
    assert sorted((row.slot, row.shard) for row in rows) == expected_positions
    assert all(row.node == "theirs" for row in rows)
    return rows


def test_duplicate_texts_are_assigned_to_same_shard(cluster_like):
    rows = [
        (doc_id, f"text {doc_id % 25}" if doc_id % 3 else str(doc_id))
        for doc_id in range(200)
    ]
    rows += [
        (None, "text 1"),
        (5, "text 5"),
        (5, "text 5"),
        (7, None),
        (8, ""),
        (9, "x" * 10**6),
    ]
    with spy_on_writes(assert_native):
        sharded_df = assign_shards(
            make_corpus(cluster_like, rows), link_by_column("text"), 3
        )
    assert_native(sharded_df)
    shards_by_text = defaultdict(set)
    for row in validate_shards(sharded_df, len(rows), 3):
        shards_by_text[row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_oversized_group_fills_a_shard(spark):
    rows = [(doc_id, "hot" if doc_id % 2 else str(doc_id)) for doc_id in range(120)]
    sharded_rows = validate_shards(
        assign_shards(make_corpus(spark, rows), link_by_column("text"), 4), 120, 4
    )
    assert (
        max(Counter(row.shard for row in sharded_rows if row.text == "hot").values())
        == 30
    )


def test_swaps_reduce_cross_shard_links_when_all_shards_are_full(spark):
    pairs = [(a, b) for a, b in combinations(range(240), 2) if a // 6 == b // 6]
    edge_cases = [(1, 1), (None, 2), (3, 999), pairs[0]]
    links = link_by_pairs(
        make_df(spark, pairs + edge_cases, "doc_id LONG, other_id LONG")
    )
    docs_df = make_corpus(spark, [(doc_id, "") for doc_id in range(240)])
    shard_by_doc = {
        r.doc_id: r.shard
        for r in validate_shards(assign_shards(docs_df, links, 3, steps=4), 240, 3)
    }
    # With random assignment, two thirds of the links would cross shards.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in pairs
    ) < 0.25 * len(pairs)


def test_move_quotas_never_exceed_shard_capacity():
    rng = random.Random(0)
    for _ in range(200):
        moves = rng.sample(list(permutations(range(4), 2)), 7)
        requested = {move: rng.randrange(9) for move in moves}
        free_slots = [rng.randrange(4) for _ in range(4)]
        quotas = compute_move_quotas(requested, free_slots)
        for (source, target), count in quotas.items():
            assert (
                min(requested[source, target], requested.get((target, source), 0))
                <= count
            )
            assert count <= requested[source, target]
            free_slots[source], free_slots[target] = (
                free_slots[source] + count,
                free_slots[target] - count,
            )
        assert min(free_slots) >= 0


def test_assigns_and_writes_fewer_documents_than_shards(spark, tmp_path):
    assert assign_shards(make_corpus(spark, []), link_by_column("text"), 8).isEmpty()
    sharded_df = assign_shards(
        make_corpus(spark, [(1, "a"), (2, "a"), (3, None)]), link_by_column("text"), 8
    )
    validate_shards(sharded_df, 3, 8)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert [
        pq.read_table(tmp_path / f"shards/shard={n}").num_rows for n in range(3)
    ] == [1, 1, 1]
