"""Read and write WARC records (ISO 28500) and store them in a content-addressed archive.

A *record* is a row of two binary columns: ``head``, its WARC header followed by any HTTP header,
and ``payload``, the rest of its block. An archive consists of two Parquet tables. ``payloads``
holds the deduplicated payloads keyed by SHA-256, and ``heads`` holds every head, byte for byte,
with the digest of its payload. Joining the tables on the digest reconstructs the records.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradevet.llm.corpus import eager_shuffle_cleanup, text_or_empty
from tradevet.operators.joins import lookup

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_NEWLINE = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_SCHEMA = "head binary, digest string, is_revisit boolean"
_PAYLOAD_SCHEMA = "digest string, payload binary"


def header_field(head: Column | str, name: str) -> Column:
    """Extract the value of a WARC header field, or null if the field is absent."""
    header = F.substring_index(F.concat(head).cast("string"), 2 * _NEWLINE, 1)
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(header, F.lit(pattern), 1), 0)


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Build one record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the smallest
    id becomes a response. The others become revisits that refer to it and have no payload.

    Null HTML is treated as empty, and a null or empty URL becomes ``about:blank``. Whitespace and
    control characters in a URL are percent-encoded. Duplicate rows produce duplicate records, and a
    page without an id is a response only if no page with an id has the same payload. Other columns
    are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        _target_uri("url").alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    original_id = F.col("original")
    payload_size = F.length("payload")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
            PAGE_ID: F.col("page_id"),
            REFERS_TO_PAGE_ID: F.when(is_revisit, original_id),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(payload_size),
        },
    )
    return lookup(captures, originals, ["digest"]).select(
        F.concat(warc_header, http_header).alias("head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _target_uri(url_col: str) -> Column:
    def percent_encode(part: Column) -> Column:
        code = F.ascii(part)
        return F.when(code <= 0x20, F.format_string("%%%02X", code)).otherwise(part)

    uri = F.coalesce(F.nullif(url_col, F.lit("")), F.lit("about:blank"))
    parts = F.regexp_extract_all(uri, F.lit(r"[\x00-\x20]|[^\x00-\x20]+"), 0)
    return F.array_join(F.transform(parts, percent_encode), "")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so that record ids are deterministic across reruns."""
    name_hash = F.md5(F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialise a header to bytes, including its terminating blank line. Omit null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_NEWLINE, F.lit(first_line), *lines, F.lit(_NEWLINE)).cast(
        "binary"
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write the records to a new archive.

    A null payload is treated as empty. A revisit without its own payload is keyed by the SHA-256
    declared in its header, so that it resolves to the referenced payload on read.
    """
    payload = F.coalesce("payload", F.lit(b""))
    is_revisit = header_field("head", "WARC-Type").eqNullSafe("revisit") & (
        F.length(payload) == 0
    )
    declared_digest = F.regexp_extract(
        F.lower(header_field("head", "WARC-Payload-Digest")),
        "^sha256:([0-9a-f]{64})$",
        1,
    )
    keyed_records = records.select(
        "head",
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2(payload, 256))
        .alias("digest"),
        is_revisit.alias("is_revisit"),
        payload.alias("payload"),
    )
    # distinct() deduplicates map-side first, so a common payload is shuffled once per task.
    payloads = (
        keyed_records.filter(~F.col("is_revisit"))
        .select("digest", "payload")
        .distinct()
    )
    with eager_shuffle_cleanup(records.sparkSession):
        payloads.write.parquet(f"{path}/payloads", compression="zstd")
        keyed_records.drop("payload").write.parquet(f"{path}/heads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records exactly as they were written, and add ``full_payload``.

    ``full_payload`` is the record's own payload or, for a revisit, the referenced payload (null if
    it is not in the archive). Every payload is verified against its digest. The read fails if a
    payload is corrupt or a non-revisit record's payload is missing.
    """
    heads = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    is_revisit = F.col("is_revisit")
    payload = F.col("payload")
    is_valid = (F.sha2(payload, 256) == F.col("digest")) | (
        is_revisit & payload.isNull()
    )
    error_message = F.format_string("the payload %s is missing or damaged", "digest")
    verified_payload = F.when(is_valid, payload).otherwise(F.raise_error(error_message))
    own_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("full_payload"))
    return (
        lookup(heads, payloads, ["digest"])
        .withColumn("full_payload", verified_payload)
        .select("head", own_payload.alias("payload"), "full_payload")
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write the records to a new directory as uncompressed WARC files that other tools can read."""
    serialised = F.concat("head", F.coalesce("payload", F.lit(b""))).cast("string")
    writer = records.select(serialised).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, lineSep=2 * _NEWLINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files of up to 2 GB each. Fail on malformed files."""

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BytesIO(data := content.as_py())
                if data.startswith(_GZIP_MAGIC):
                    stream = gzip.open(stream)
                for records in batched(_parse_records(stream, file_path), 100):
                    yield pa.record_batch(
                        list(zip(*records)), names=["head", "payload"]
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_batches, "head binary, payload binary")


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    header = b""
    for line in stream:
        if header or line.strip():
            header += line
        if not header or line.strip():
            continue
        length = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length[1])) if length else b""
        if not header.startswith(b"WARC/") or not length or len(block) < int(length[1]):
            raise ValueError(
                f"{file_path} holds a broken WARC record: {header[:200]!r}"
            )
        is_http = re.search(rb"(?im)^Content-Type:[ \t]*application/http", header)
        blank_line = is_http and re.search(rb"\r?\n\r?\n", block)
        payload_offset = blank_line.end() if blank_line else 0
        yield header + block[:payload_offset], block[payload_offset:]
        header = b""
    if header:
        raise ValueError(f"{file_path} ends inside a WARC header")
