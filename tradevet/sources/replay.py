"""Replay of unmodified historical data, to backfill a job or test it before go-live."""

import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import count_below
from tradevet.functions.times import (
    truncate_to_day,
    epoch_seconds,
    timestamp_ntz_literal,
)
from tradevet.operators.joins import union_all
from tradevet.parallel import run_concurrently
from tradevet.schemas import TRADE_COLUMNS
from tradevet.sources.csv_tables import ROWS_PER_FILE, write_csv
from tradevet.sources.feeds import FeedPaths
from tradevet.sources.files import Location
from tradevet.sources.scratch import create_scratch_folder

_SAFE_FILE_NAME = re.compile(r"[A-Za-z0-9_.-]+")


def _rows_per_file(rows: DataFrame) -> int:
    """Return a per-file row limit that yields multiple files per core, even for a short history."""
    target_rows = rows.count() // (
        2 * rows.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(target_rows, 10_000), ROWS_PER_FILE)


def filter_received_before(rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows received before ``cutoff``."""
    return rows.filter(F.col("received_at") < timestamp_ntz_literal(cutoff))


def write_csv_feeds(
    trades: DataFrame, limits: DataFrame, positions: DataFrame | None = None
) -> FeedPaths:
    """Write the tables as the gzipped CSV feeds that a source system would send."""
    spark = trades.sparkSession
    folder = create_scratch_folder(spark, "feeds")
    feeds = {
        "trades": trades.select(*TRADE_COLUMNS),
        "limits": limits,
        "positions": positions,
    }
    paths = {name: f"{folder}/{name}" for name, df in feeds.items() if df is not None}
    write_feed = partial(write_csv, rows_per_file=_rows_per_file(trades), gzip=True)
    run_concurrently(
        spark, [partial(write_feed, feeds[name], path) for name, path in paths.items()]
    )
    return FeedPaths(**paths)


def _write_partitioned(rows: DataFrame, label: Column) -> dict[str, str]:
    """Write the rows partitioned by label in one pass, and return a sorted label-to-path map."""
    folder = f"{create_scratch_folder(rows.sparkSession, 'deliveries')}/data"
    writer = rows.withColumn("delivery", label).write.partitionBy("delivery")
    writer.option("maxRecordsPerFile", _rows_per_file(rows)).parquet(folder)
    names = Location(rows.sparkSession, folder).names()
    return {name.removeprefix("delivery="): f"{folder}/{name}" for name in names}


def split_by_arrival_period(rows: DataFrame, period: str) -> dict[str, DataFrame]:
    """Split the rows by arrival ``year``, ``quarter`` or ``month``, keyed by period start date."""
    reader = rows.sparkSession.read.schema(rows.schema)
    folders = _write_partitioned(rows, F.trunc(truncate_to_day("received_at"), period))
    return {name: reader.parquet(folder) for name, folder in folders.items()} or {
        "empty": rows
    }


def land_in_waves(feeds: Mapping[str, DataFrame], num_batches: int) -> Iterator[int]:
    """Write each feed to its landing folder as Parquet batches, in ``received_at`` order.

    The history is split into time ranges with roughly equal row counts, using the same boundaries
    for all feeds. Each batch's index is yielded once the batch has landed.
    """
    spark = next(iter(feeds.values())).sparkSession
    arrival_seconds = epoch_seconds(F.col("received_at"))
    arrivals_df = union_all(
        df.select(arrival_seconds.alias("second")) for df in feeds.values()
    )
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        arrivals_df.approxQuantile("second", probabilities, 0.05 / num_batches)
        if probabilities
        else []
    )
    batch_label = count_below(F.lit(boundaries).cast("array<double>"), arrival_seconds)
    staged_folders = run_concurrently(
        spark, [partial(_write_partitioned, df, batch_label) for df in feeds.values()]
    )

    for index in range(num_batches):
        for (landing_path, df), folders in zip(feeds.items(), staged_folders):
            target = f"{landing_path}/wave-{index}"
            Location(spark, landing_path).make_folder()
            if str(index) in folders:
                Location(spark, folders[str(index)]).move_to(target)
            elif index == 0:
                # An empty first batch lets a job create its tables even if no rows ever arrive.
                df.limit(0).write.parquet(target)
        yield index


def group_files_into_waves(
    df: DataFrame, path: str, num_batches: int
) -> list[list[str]]:
    """Group the file names of the table at ``path`` into batches of roughly equal byte size.

    Return an empty list if any file is in a subfolder, has a name that a stream could interpret as
    a glob pattern, or exceeds the target batch size.
    """
    folder = Location(df.sparkSession, path)
    prefix = f"{folder.full_path()}/"
    sizes = {
        f.path.removeprefix(prefix): f.length for f in folder.walk() if not f.is_hidden
    }
    total_bytes = sum(sizes.values())
    is_supported_layout = len(sizes) == len(df.inputFiles()) and all(
        map(_SAFE_FILE_NAME.fullmatch, sizes)
    )
    if not (
        sizes
        and is_supported_layout
        and all(0 < size * num_batches <= total_bytes for size in sizes.values())
    ):
        return []
    batches: list[list[str]] = [[] for _ in range(num_batches)]
    cumulative_bytes = 0
    for name in sorted(sizes):
        batches[cumulative_bytes * num_batches // total_bytes].append(name)
        cumulative_bytes += sizes[name]
    return [batch for batch in batches if batch]
