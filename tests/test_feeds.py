"""Tests for reading and writing CSV feeds, using synthetic file contents."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import to_multiset, make_df, limit, write_parquet
from tradevet.errors import InvalidFeedError
from tradevet.schemas import LIMITS, build_string_schema
from tradevet.sources.csv_tables import read_csv, write_csv
from tradevet.sources.feeds import FeedPaths, read_limits

CSV_EDGE_CASES = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "#a",
    ",",
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
]
CSV_EDGE_CASES += ["\n", "\r", "a\r\nb", "\0", "\xe9\U0001f4b6", "\ufeffa"]


def write_temp_file(tmp_path, content, name="feed.csv"):
    (tmp_path / name).write_bytes(content.encode())
    return str(tmp_path / name)


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = make_df(
        spark,
        [(a, b) for a in CSV_EDGE_CASES for b in CSV_EDGE_CASES],
        "a STRING, b STRING",
    )
    write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(df)


def test_round_trip_preserves_typed_values(cluster_like, tmp_path):
    schema = "a DECIMAL(20,2), b DATE, c TIMESTAMP_NTZ, d BOOLEAN, e BIGINT, f INT"
    boundary_row = (
        Decimal("9" * 18 + ".99"),
        date.min,
        datetime(2026, 3, 8, 2, 30, 0, 1),
        True,
        -(2**63),
        7,
    )
    typical_row = (
        Decimal("0.00"),
        date(1582, 10, 10),
        datetime(2026, 1, 1),
        False,
        0,
        -1,
    )
    df = make_df(cluster_like, [boundary_row, typical_row, (None,) * 6], schema)
    write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(cluster_like, str(tmp_path / "out"), df.schema)
    ) == to_multiset(df)


@pytest.mark.parametrize("multiline", [True, False])
def test_columns_are_matched_by_name_and_short_records_are_null_padded(
    spark, tmp_path, multiline
):
    path = write_temp_file(
        tmp_path, "\ufeffstatus,desk.note,trade_id\r\n ACTIVE ,x,TRD-1\r\n\r\nN/A\r\n"
    )
    trades_df = FeedPaths(path, multiline=multiline).read(spark).trades
    expected = [("TRD-1", " ACTIVE ", None), (None, None, None)]
    assert to_multiset(trades_df, "trade_id", "status", "buy_sell") == to_multiset(
        expected
    )
    assert trades_df.count() == 2


@pytest.mark.parametrize("multiline", [True, False])
def test_record_with_too_many_fields_raises(spark, tmp_path, multiline):
    path = write_temp_file(tmp_path, "a,b\n1,2\n1,000,2\n")
    with pytest.raises(Exception, match="too many fields: 1,000,2"):
        read_csv(spark, path, build_string_schema("ab"), multiline=multiline).select(
            "b"
        ).collect()


def test_header_mismatch_between_files_raises(spark, tmp_path):
    write_temp_file(tmp_path, "a,b\n1,2\n", "one.csv")
    write_temp_file(tmp_path, "b,a\n2,1\n", "two.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), build_string_schema("ab")).collect()


def test_unnamed_column_is_ignored_and_duplicate_column_raises(spark, tmp_path):
    path = write_temp_file(tmp_path, ",a\n0,x\n")
    assert to_multiset(read_csv(spark, path, build_string_schema("a"))) == to_multiset(
        ["x"]
    )
    with pytest.raises(InvalidFeedError, match="twice"):
        read_csv(
            spark, write_temp_file(tmp_path, "a,a\n1,2\n"), build_string_schema("a")
        )


@pytest.mark.parametrize("multiline", [True, False])
def test_headers_with_unnamed_column_are_validated_across_files(
    spark, tmp_path, multiline
):
    def read_feed():
        schema = build_string_schema(["trade_id", "status"])
        return read_csv(spark, str(tmp_path), schema, multiline=multiline)

    write_temp_file(tmp_path, ",trade_id,status\n0,T1,ACTIVE\n", "one.csv")
    write_temp_file(tmp_path, '\ufeff"",trade_id,status\r\n0,T2,SETTLED\r\n', "two.csv")
    assert to_multiset(read_feed()) == to_multiset(
        [("T1", "ACTIVE"), ("T2", "SETTLED")]
    )
    write_temp_file(tmp_path, ",status,trade_id\n0,ACTIVE,T3\n", "three.csv")
    with pytest.raises(InvalidFeedError, match="three.csv.* different headers"):
        read_feed()


def test_empty_file_returns_empty_feed(spark, tmp_path):
    assert FeedPaths(write_temp_file(tmp_path, "")).read(spark).trades.isEmpty()


@pytest.mark.parametrize("ids", [["CP1", "CP1"], ["CP1", None]])
def test_duplicate_or_null_limits_key_raises(spark, tmp_path, ids):
    path = write_parquet(tmp_path / "limits.parquet", map(limit, ids), LIMITS)
    with pytest.raises(InvalidFeedError, match=f"unique and not null.*{ids[1]}"):
        read_limits(spark, path)
