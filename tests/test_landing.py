"""Check that every landing folder file is loaded or recorded as skipped, using synthetic files."""

import os
import time

import pytest

from tests.builders import to_multiset
from tradevet.plans import archive, staging
from tradevet.sources import landing as landing_module
from tradevet.sources.deliveries import SKIP_REASON
from tradevet.sources.landing import LandingFolder
from tradevet.sources.store import TableStore
from tradevet.streaming import file_ingest

FILES = {
    "trades/monday (100% resent).csv": "trade_id\r\nA\r\n",
    "trades/empty.csv": "",
    "trades/B.CSV": "trade_id\nB\n",
    "trades/_c.csv": "trade_id\nC\n",
    "trades/2026/d.csv": "trade_id\nD\n",
    "trades/.upload/e.csv": "trade_id\nE\n",
    "trades/huge.csv": "trade_id\n" + "F\n" * 100,
    "trades/notes.txt": "call the desk",
    "quotes/g.csv": "trade_id\nG\n",
    "loose.csv": "trade_id\nH\n",
}
UNREADABLE = {
    "_c.csv": "HIDDEN_NAME",
    ".upload/e.csv": "HIDDEN_NAME",
    "huge.csv": "TOO_LARGE",
}
NOT_LOADED = UNREADABLE | {
    "notes.txt": "NOT_CSV",
    "g.csv": "OTHER_FEED",
    "loose.csv": "OTHER_FEED",
}


@pytest.fixture
def land(tmp_path):
    def write_file(name, content, days_old=0):
        path = tmp_path / "landing zone" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (time.time() - days_old * 86_400,) * 2)

    return write_file


@pytest.fixture
def landing(spark, tmp_path, land, monkeypatch):
    monkeypatch.setattr(landing_module, "MAX_FILE_BYTES", 100)
    for name, content in FILES.items():
        land(name, content)
    return LandingFolder(spark, f"{tmp_path}/landing zone/")


def collect_skipped_files(store):
    return to_multiset(store.read(staging.SKIPPED_FILES), "file_name", SKIP_REASON)


def test_staging_records_every_file_as_loaded_or_skipped(landing, store):
    staging.load_staging(landing.files(), store)
    assert to_multiset(store.read("transactions"), "trade_id") == to_multiset(
        ["A", "B", "D"]
    )
    expected_files = ["monday (100% resent).csv", "empty.csv", "B.CSV", "2026/d.csv"]
    assert to_multiset(store.read(staging.LOADED_FILES), "file_name") == to_multiset(
        expected_files
    )
    assert collect_skipped_files(store) == to_multiset(list(NOT_LOADED.items()))


def test_archive_records_every_file_exactly_once(landing, store):
    assert archive.archive_files(landing.files(), store)
    assert not archive.archive_files(landing.files(), store)
    sizes = dict(
        store.read(archive.MANIFEST).select("file_name", "size_bytes").collect()
    )
    assert (len(sizes), sizes["empty.csv"], sizes["notes.txt"]) == (7, 0, 13)
    assert collect_skipped_files(store) == to_multiset(list(UNREADABLE.items()))


def test_stream_records_every_file_exactly_once_regardless_of_age(landing, land, store):
    def run_ingestion():
        file_ingest.ingest_landing_folder(landing, store.root)
        return TableStore(store.spark, store.root)

    run_ingestion()
    land("trades/late.csv", "trade_id\nLATE\n", days_old=30)
    run_ingestion()
    land("trades/empty again.csv", "")
    output_store = run_ingestion()
    assert to_multiset(output_store.read("transactions"), "trade_id") == to_multiset(
        ["A", "B", "D", "LATE"]
    )
    summary = to_multiset(
        file_ingest.summarise_loaded_contents(output_store), "deliveries", "rows_loaded"
    )
    assert summary == {(1, 1): 4, (2, 0): 1}
    assert collect_skipped_files(output_store) == to_multiset(list(NOT_LOADED.items()))
