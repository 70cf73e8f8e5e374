"""Test corpus reports against reference SQL and checksums computed in Python."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.builders import to_multiset
from tests.llm.test_simhash import reference_fingerprint
from tradevet.llm import queries

REFERENCE_SQL = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module")
def texts(small_tables):
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, small_tables, report):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{small_tables}/{table}.parquet").create_view(table)
        expected = conn.sql(REFERENCE_SQL[report])
        result_df = report(spark, small_tables)
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())


def test_fingerprints_are_sixteen_hex_digits(spark, small_tables, texts):
    expected = [
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    components_df = queries.simhash_components(spark, small_tables)
    assert to_multiset(components_df, "doc_id", "fingerprint") == to_multiset(expected)


def test_manifest_has_size_and_checksum_for_every_document(spark, small_tables, texts):
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in texts.items()
    ]
    manifest_df = queries.shard_manifest(spark, small_tables)
    assert to_multiset(manifest_df, "doc_id", "size", "text_crc32") == to_multiset(
        expected
    )


def test_packed_chunks_cover_all_documents_with_low_padding(spark, small_tables, texts):
    chunks = queries.packed_pieces(spark, small_tables).collect()
    token_counts = {chunk.doc_id: chunk.doc_tokens for chunk in chunks}
    assert set(token_counts) == set(texts)
    assert sum(chunk.length for chunk in chunks) == sum(token_counts.values())
    assert sum(token_counts.values()) > 0.98 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_holdout_split_selects_one_quarter_by_doc_id_crc32(spark):
    split_df = (
        spark.range(-50, 50).toDF("doc_id").select("doc_id", queries.is_held_out())
    )
    assert to_multiset(split_df) == to_multiset(
        [(n, zlib.crc32(str(n).encode()) % 4 == 2) for n in range(-50, 50)]
    )
