"""Tests for Spark session defaults, which never override explicit configuration."""

from tradevet.session import (
    BATCH_DEFAULTS,
    ROCKSDB_STATE_DEFAULTS,
    apply_defaults,
    temporary_defaults,
)


def test_apply_defaults_preserves_explicit_config(spark):
    session = spark.newSession()
    overridden_key, *remaining_keys = BATCH_DEFAULTS
    session.conf.set(overridden_key, "12345")
    assert apply_defaults(session) == remaining_keys
    assert session.conf.get(overridden_key) == "12345"


def test_temporary_defaults_are_unset_on_exit(spark):
    session = spark.newSession()
    with temporary_defaults(session, ROCKSDB_STATE_DEFAULTS):
        assert {
            key: session.conf.get(key) for key in ROCKSDB_STATE_DEFAULTS
        } == ROCKSDB_STATE_DEFAULTS
    assert not any(session.conf.get(key, None) for key in ROCKSDB_STATE_DEFAULTS)


def test_partitioned_write_skips_sort(spark, tmp_path):
    session = spark.newSession()
    apply_defaults(session)
    table_clauses = f"USING parquet PARTITIONED BY (wave) LOCATION '{tmp_path}'"
    session.sql(f"CREATE TABLE waves (id BIGINT, wave BIGINT) {table_clauses}")
    (plan,) = session.sql(
        "EXPLAIN INSERT INTO waves SELECT id, id % 3 FROM range(9)"
    ).first()
    session.sql("DROP TABLE waves")
    assert "WriteFiles" in plan and "Sort " not in plan
