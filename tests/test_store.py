"""Tests for atomic, ordered and non-destructive table commits."""

import random
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from tests.builders import to_multiset, make_df, crash_before_commit
from tradevet.errors import StoreError, TradevetError
from tradevet.parallel import run_concurrently
from tradevet.sources import scratch
from tradevet.sources import store as store_module
from tradevet.sources.files import Location
from tradevet.sources.store import DELETED, DESTINATION_COLUMN, TableStore


def reopen_store(store):
    return TableStore(store.spark, store.root)


def test_multi_table_commit_is_atomic(spark, store):
    with store.commit("first") as commit:
        commit.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with crash_before_commit(), store.commit("second") as commit:
        commit.replace("a", spark.range(5))
        commit.append("b", spark.range(5))
    for reader in (store, reopen_store(store)):
        assert [reader.read(name).count() for name in "ab"] == [1, 2]
        assert reader.has_applied("first") and not reader.has_applied("second")
    assert len(store.retired_folders()) == 2


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    with store.commit() as commit:
        commit.replace("a", spark.range(3))
    snapshot_df = store.read("a")
    with store.commit() as commit:
        commit.replace("a", spark.range(1))
    assert (snapshot_df.count(), store.read("a").count()) == (3, 1)


def test_conflicting_commit_is_rejected(spark, store):
    stale_store = reopen_store(store)
    with store.commit() as commit:
        commit.replace("a", spark.range(1))
    with pytest.raises(StoreError, match="another job"), stale_store.commit() as commit:
        commit.replace("a", spark.range(2))
    assert reopen_store(store).read("a").count() == 1


def test_reading_missing_table_raises_store_error(store):
    with pytest.raises(StoreError, match="no table a"):
        store.read("a")


def test_upserts_and_appends_survive_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rng, keys = random.Random(1), [None, *range(12)]
    schema = f"key INT, value DOUBLE, {DELETED} BOOLEAN"
    batches = [[(key, rng.random(), False) for key in range(5000)]]
    for _ in range(5):
        batches.append(
            [(key, rng.random(), rng.random() < 0.4) for key in rng.sample(keys, 6)]
        )
    latest_by_key = {}
    for batch_id, batch in enumerate(batches):
        with store.commit() as commit:
            commit.upsert("keyed", make_df(spark, batch, schema).coalesce(1), ["key"])
            commit.append("log", spark.range(batch_id, batch_id + 1))
        latest_by_key |= {
            key: None if deleted else value for key, value, deleted in batch
        }
    expected = [
        (key, value) for key, value in latest_by_key.items() if value is not None
    ]
    assert to_multiset(store.read("keyed")) == to_multiset(expected)
    keys_df = make_df(spark, zip(keys * 2), "key INT")
    assert to_multiset(store.read("keyed", keys_of=keys_df)) == to_multiset(
        [row for row in expected if row[0] in keys]
    )
    assert to_multiset(store.read("log")) == to_multiset(list(range(6)))
    assert len({Path(file).parent for file in store.read("keyed").inputFiles()}) <= 3


def test_key_lookup_prunes_files(cluster_like, tmp_path):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    store = TableStore(session, str(tmp_path))
    keys = [None, "", "\uffff", "\U0001f4b6", *(f"TRD-{n:05d}" for n in range(4000))]
    with store.commit() as commit:
        commit.upsert("book", make_df(session, zip(keys), "key STRING"), ["key"])

    def read_keys(*lookup_keys):
        return store.read(
            "book", keys_of=make_df(session, zip(lookup_keys), "key STRING")
        )

    matched_df = read_keys("TRD-00700", "TRD-03000", "TRD-03001", "TRD-03000x")
    assert to_multiset(matched_df) == to_multiset(
        ["TRD-00700", "TRD-03000", "TRD-03001"]
    )
    assert (
        len(matched_df.inputFiles()) <= 3 and len(store.read("book").inputFiles()) == 20
    )
    assert to_multiset(read_keys(*keys[:4])) == to_multiset(keys[:4]) and to_multiset(
        read_keys(*keys)
    ) == to_multiset(keys)
    assert read_keys("\U0010ffff").isEmpty() and read_keys().isEmpty()


def test_append_split_routes_rows_to_multiple_tables(spark, store):
    schema = f"id INT, note STRING, {DESTINATION_COLUMN} STRING"
    df = make_df(spark, [(1, "x", "a"), (2, "y", "b")], schema)
    for _ in range(2):
        with store.commit() as commit:
            commit.append_split(
                df, {"a": ["id"], "b": ["note", "id"], "unused": ["id"]}
            )
    assert to_multiset(store.read("a")) == {1: 2} and to_multiset(store.read("b")) == {
        ("y", 2): 2
    }
    assert store.read("unused").isEmpty() and not store.retired_folders()


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.create_scratch_folder(spark, "test").startswith(
        checkpoint_dir.rstrip("/")
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    create_folder = partial(scratch.create_scratch_folder, spark, "test")
    unscoped_path = create_folder()
    with scratch.scratch_scope():
        scoped_paths = [create_folder(), *run_concurrently(spark, [create_folder])]
    assert [
        Location(spark, path).exists() for path in (unscoped_path, *scoped_paths)
    ] == [True, False, False]


def test_reopened_store_loads_latest_commit(store):
    for commit_number in range(1, 10):
        with store.commit(number=commit_number):
            pass
        assert reopen_store(store).progress == {"number": commit_number}


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(TradevetError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(mock_spark, "test")
