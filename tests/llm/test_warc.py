"""Test byte-exact round trips through the archive and WARC files, using synthetic pages."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import to_multiset, make_df
from tests.llm.corpora import make_corpus
from tradevet.llm import warc

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
SHARED, SHORT = "é" * 50, "s" * 99
WARC_LIKE_HTML = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
ROWS = [
    (7, "http://a.example/7", SHARED),
    (3, "http://a.example/3", SHARED),
    (3, "http://a.example/3", SHARED),
    (None, "", SHARED),
    (4, "http://a.example/ x\r\nWARC-Type: revisit", SHORT),
    (5, None, SHORT),
    (6, "http://a.example/6", None),
    (8, "http://ü.example/", WARC_LIKE_HTML),
    (9, "http://a.example/9", "long " * 1_000_000),
]


def collect_headers_and_payloads(records):
    header_names = (warc.PAGE_ID, "warc-type", warc.REFERS_TO_PAGE_ID)
    return to_multiset(
        records.select(
            *[warc.header_field("head", name) for name in header_names], "full_payload"
        )
    )


@pytest.fixture(scope="module")
def records(cluster_like):
    return warc.build_page_records(make_corpus(cluster_like, ROWS, PAGES_SCHEMA))


def test_archive_round_trips_records_and_deduplicates_payloads(records, tmp_path):
    warc.write_archive(records, str(tmp_path))
    restored_df = warc.read_archive(records.sparkSession, str(tmp_path))
    assert to_multiset(restored_df, "head", "payload") == to_multiset(records)
    assert pq.read_table(tmp_path / "payloads").num_rows == 5
    revisits = [
        ("7", "revisit", "3", SHARED.encode()),
        (None, "revisit", "3", SHARED.encode()),
    ]
    responses = [
        (str(page_id), "response", None, (html or "").encode())
        for page_id, _, html in ROWS
        if page_id not in (7, None)
    ]
    assert collect_headers_and_payloads(restored_df) == to_multiset(
        revisits + responses
    )


def test_headers_have_correct_lengths_digests_and_references(records):
    headers = {}
    for head, payload in records.collect():
        warc_header, http_header = head.decode().split("\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in warc_header.split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(http_header) + len(payload)
        headers[fields.get(warc.PAGE_ID)] = fields
    digest = hashlib.sha256(SHARED.encode()).hexdigest()
    assert headers["7"]["WARC-Payload-Digest"] == f"sha256:{digest}"
    assert headers["7"]["WARC-Refers-To"] == headers["3"]["WARC-Record-ID"]
    assert len({fields["WARC-Record-ID"] for fields in headers.values()}) == len(
        headers
    )
    assert (
        headers["4"]["WARC-Target-URI"]
        == "http://a.example/%20x%0D%0AWARC-Type:%20revisit"
    )
    assert headers["5"]["WARC-Target-URI"] == "about:blank"


def test_records_round_trip_through_warc_files(records, tmp_path):
    warc.write_warc_files(records, str(tmp_path / "files"), records_per_file=2)
    assert to_multiset(
        warc.read_warc_files(records.sparkSession, str(tmp_path / "files"))
    ) == to_multiset(records)


def test_external_warc_file_round_trips_through_archive_byte_for_byte(spark, tmp_path):
    external_records = [
        b"WARC/1.0\r\nwarc-type:resource\r\nX-Odd:  \xff\r\nContent-Length: 4\r\n\r\n\x89\xfe\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:X\r\n"
        b"Content-Length: 0\r\n\r\n",
    ]
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(gzip.compress(r + b"\r\n\r\n") for r in external_records)
    )
    warc.write_archive(
        warc.read_warc_files(spark, str(tmp_path / "in.warc.gz")), f"{tmp_path}/a"
    )
    warc.write_warc_files(
        warc.read_archive(spark, f"{tmp_path}/a"), f"{tmp_path}/out", 1
    )
    file_contents = {
        file.read_bytes() for file in (tmp_path / "out").glob("part-*")
    } - {b""}
    assert file_contents == {record + b"\r\n\r\n" for record in external_records}


@pytest.mark.parametrize("stored", [[b"deliberately corrupted"], []])
def test_read_archive_raises_on_corrupt_or_missing_payload(spark, tmp_path, stored):
    digest = hashlib.sha256(b"payload").hexdigest()
    headers_df = make_df(
        spark, [(b"", digest, False)], "head BINARY, digest STRING, is_revisit BOOLEAN"
    )
    headers_df.write.parquet(str(tmp_path / "heads"))
    schema = pa.schema({"digest": pa.string(), "payload": pa.binary()})
    pq.write_table(
        pa.table([[digest] * len(stored), stored], schema=schema), tmp_path / "payloads"
    )
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_round_trips(spark, tmp_path):
    warc.write_archive(
        warc.build_page_records(make_corpus(spark, [], PAGES_SCHEMA)), str(tmp_path)
    )
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
