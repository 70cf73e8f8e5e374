"""Compare file ingestion with Python's CSV reader. Inputs are synthetic, many deliberately malformed."""

import csv
import hashlib
import io
import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    to_multiset,
    make_delivered_file,
    make_df,
    crash_before_commit,
)
from tests.odd_tables import write_tables
from tests.test_parsing import reference_amount
from tradevet.domain import NULL_TOKENS
from tradevet.plans import archive, staging
from tradevet.queries import ingestion, streams
from tradevet.schemas import DELIVERED_FILES, TRADE_COLUMNS
from tradevet.sources.deliveries import parse_records
from tradevet.sources.feeds import FEEDS
from tradevet.sources.store import TableStore

VALUES = ["", "a", " a ", "12.5", "NA", "nan", " NULL"]
VALUES += [",", '"', '""', "\n", "\r\n", 'a,"b"\n\nc', "\xe9"]


def parse_with_python(content, columns):
    """Parse CSV content and return the well-formed records as tuples and the malformed count."""
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    valid_records = [
        dict(zip(header, record)) for record in records if len(record) <= len(header)
    ]
    values = [[record.get(name, "") for name in columns] for record in valid_records]
    rows = [
        tuple(None if value in NULL_TOKENS else value for value in row)
        for row in values
    ]
    return rows, len(records) - len(valid_records)


def random_csv_content(rng):
    header = rng.sample([*TRADE_COLUMNS, "comment", "a,b"], rng.randint(1, 18))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerows([[]] * rng.randint(0, 1) + [header])
    for _ in range(rng.randint(0, 8)):
        writer.writerow(
            rng.choices(
                VALUES, k=rng.choice([0, 1, *[len(header)] * 4, len(header) + 1])
            )
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def hash_content(file):
    return hashlib.sha256(file["content"].encode()).hexdigest()


@pytest.fixture(scope="module")
def files(small_tables):
    rng = random.Random(9)
    contents = [random_csv_content(rng) for _ in range(150)] + [
        "",
        "",
        "\ufeff",
        "\r\n\n",
    ]
    contents += [*contents[:5], 'trade_id\n"' + 'long, ""quoted""\n' * 5000 + '"']
    synthetic_files = [
        make_delivered_file(
            -i, content, received_at=datetime(2025, rng.randint(1, 12), 1)
        )
        for i, content in enumerate(contents, start=1)
    ]
    unknown_feed_file = make_delivered_file(-1000, contents[0], feed="other")
    return [
        *pq.read_table(f"{small_tables}/feed_files.parquet").to_pylist(),
        *synthetic_files,
        unknown_feed_file,
    ]


@pytest.fixture(scope="module")
def tables(files, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("files"), {"feed_files": files})


def test_ingested_records_match_python_csv_reader(spark, files, tables):
    expected = [
        (file["file_id"], *record)
        for file in files
        if file["feed"] == "trades"
        for record in parse_with_python(file["content"], TRADE_COLUMNS)[0]
    ]
    assert to_multiset(ingestion.ingested_trades(spark, tables)) == to_multiset(
        expected
    )


def test_control_totals_after_two_loads_match_single_pass(spark, files, tables):
    expected = []
    for feed in FEEDS:
        columns = feed.schema.names
        parsed = [
            parse_with_python(f["content"], columns)
            for f in files
            if f["feed"] == feed.name
        ]
        rows = [row for valid_rows, _ in parsed for row in valid_rows]
        amounts = [
            reference_amount(row[columns.index(feed.amount_column)] or "") or 0
            for row in rows
        ]
        malformed_count = sum(count for _, count in parsed)
        null_count = sum(row.count(None) for row in rows)
        expected.append(
            (
                feed.table,
                len(parsed),
                len(rows),
                malformed_count,
                null_count,
                sum(amounts),
            )
        )
    assert to_multiset(ingestion.staged_totals(spark, tables)) == to_multiset(expected)


def test_column_profiles_count_non_null_and_parseable_values(spark, files, tables):
    profiles = {
        row[:2]: row for row in ingestion.staged_columns(spark, tables).collect()
    }
    assert len(profiles) == sum(len(feed.schema) for feed in FEEDS)
    for feed in FEEDS:
        contents = [file["content"] for file in files if file["feed"] == feed.name]
        rows = [
            row
            for text in contents
            for row in parse_with_python(text, feed.schema.names)[0]
        ]
        for name, column_values in zip(feed.schema.names, zip(*rows)):
            profile, values = profiles[feed.table, name], [
                v for v in column_values if v is not None
            ]
            assert profile.readable <= profile.filled == len(values)
            if profile.declared_type == "decimal(20,2)":
                assert profile.readable == sum(
                    reference_amount(value) is not None for value in values
                )


def test_stream_deduplicates_files_by_content_hash(cluster_like, files, tables):
    trade_files = [file for file in files if file["feed"] == "trades"]
    delivery_counts = Counter(map(hash_content, trade_files))
    parsed = {
        hash_content(f): parse_with_python(f["content"], TRADE_COLUMNS)
        for f in trade_files
    }
    expected = [
        (sha, delivery_counts[sha], len(rows), malformed)
        for sha, (rows, malformed) in parsed.items()
    ]
    assert to_multiset(streams.streamed_files(cluster_like, tables)) == to_multiset(
        expected
    )


def test_manifest_references_earliest_file_with_same_content(
    cluster_like, files, tables
):
    first_id_by_hash, expected = {}, []
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        file_id = file["file_id"]
        size = len(file["content"].encode())
        first_file_id = first_id_by_hash.setdefault(hash_content(file), file_id)
        expected.append(
            (file_id, size, hash_content(file), first_file_id, first_file_id != file_id)
        )
    assert to_multiset(ingestion.archive_manifest(cluster_like, tables)) == to_multiset(
        expected
    )


def test_archive_appends_only_new_files(spark, store):
    def add_to_archive(*records):
        return archive.archive_files(make_df(spark, records, DELIVERED_FILES), store)

    original_file = make_delivered_file(1, "\ufeffa\r\n")
    earlier_copy = make_delivered_file(
        2, original_file["content"], received_at=datetime(2020, 1, 1)
    )
    assert add_to_archive(original_file)
    with crash_before_commit():
        add_to_archive(original_file, earlier_copy)
    assert add_to_archive(make_delivered_file(1, "altered"), earlier_copy)
    assert not add_to_archive(original_file, earlier_copy)
    archived_df = store.read(archive.ARCHIVED_FILES)
    assert [bytes(row.content) for row in archived_df.collect()] == [
        b"\xef\xbb\xbfa\r\n"
    ] * 2
    assert to_multiset(
        store.read(archive.MANIFEST), "file_id", "first_file_id"
    ) == to_multiset([(1, 2), (2, 2)])


def test_malformed_records_are_stored_with_source_file_name(spark, store):
    files_df = make_df(
        spark,
        [make_delivered_file(1, "trade_id,status\nA,x\nB,x,\nC")],
        DELIVERED_FILES,
    )
    staging.load_staging(files_df, store)
    staging.create_missing_tables(store)
    assert to_multiset(
        store.read("transactions"), "record_no", "trade_id"
    ) == to_multiset([(1, "A"), (3, "C")])
    malformed_records = to_multiset(
        store.read(staging.MALFORMED_RECORDS), "file_name", "record_no", "record"
    )
    assert malformed_records == to_multiset([("trades_1.csv", 2, "B,x,")])


def test_missing_tables_are_created_empty_with_string_columns(store):
    staging.create_missing_tables(store)
    for feed in FEEDS:
        assert store.read(feed.table).dtypes[2:] == [
            (name, "string") for name in feed.schema.names
        ]
        assert store.read(feed.table).isEmpty()


def test_quote_in_unquoted_field_does_not_merge_records(spark):
    files_df = make_df(
        spark, [make_delivered_file(1, 'a,b\n5" disk,1\nnext,2"\n')], DELIVERED_FILES
    )
    assert to_multiset(parse_records(files_df, ["a", "b"]), "a", "b") == to_multiset(
        [('5" disk', "1"), ("next", '2"')]
    )


def test_large_file_is_parsed_across_multiple_tasks(cluster_like, tmp_path):
    rng, buffer = random.Random(4), io.StringIO()
    csv.writer(buffer).writerows(
        [TRADE_COLUMNS, *(rng.choices(VALUES, k=16) for _ in range(9000))]
    )
    contents = [buffer.getvalue(), "trade_id\nTRD-1"]
    store = TableStore(cluster_like, str(tmp_path))
    files = [
        make_delivered_file(file_id, content)
        for file_id, content in enumerate(contents)
    ]
    staging.load_staging(make_df(cluster_like, files, DELIVERED_FILES), store)

    staged_df = store.read("transactions")
    expected = [
        row
        for content in contents
        for row in parse_with_python(content, TRADE_COLUMNS)[0]
    ]
    assert to_multiset(staged_df, *TRADE_COLUMNS) == to_multiset(expected)
    # The same task parses and writes a record, so output files show how parsing was distributed.
    rows_per_task = to_multiset(
        staged_df.filter("file_id = 0").select(F.input_file_name())
    )
    assert len(rows_per_task) == 3 and max(rows_per_task.values()) <= 6000
