"""Run streaming queries with exactly-once micro-batch commits."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradevet.errors import StoreError
from tradevet.operators.joins import estimate_size_bytes, union_all
from tradevet.session import BATCH_DEFAULTS, temporary_defaults
from tradevet.sources.files import MAX_BATCH_BYTES, Location, file_stream_options
from tradevet.sources.replay import group_files_into_waves, land_in_waves
from tradevet.sources.scratch import create_scratch_folder, scratch_scope
from tradevet.sources.store import Commit, TableStore

# Target amount of batch data, in on-disk bytes, that one shuffle partition loads into memory.
BATCH_BYTES_PER_PARTITION = 16 * 2**20

_BYTES_PER_STATE_PARTITION = 4 * 2**30
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_UNLIMITED_FILES_PER_TRIGGER = 2**31 - 1


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a folder, oldest first and in bounded batches."""
    reader = spark.readStream.schema(schema).options(**file_stream_options(max_files))
    return reader.parquet(folder, recursiveFileLookup=True)


def _read_file_stream(df: DataFrame, path: str, names: Sequence[str]) -> DataFrame:
    """Stream the unprocessed files among ``names`` from the table at ``path`` as one batch."""
    joined_names = ",".join(names)
    reader = df.sparkSession.readStream.options(
        **file_stream_options(_UNLIMITED_FILES_PER_TRIGGER)
    )
    return reader.schema(df.schema).parquet(path, pathGlobFilter=f"{{{joined_names}}}")


def get_checkpoint_path(output: str) -> str:
    """Return the checkpoint location (offsets and state) of the stream writing to ``output``."""
    return f"{output}/checkpoint"


def start_micro_batch_writer(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, Commit], object],
    interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Apply each micro-batch to the tables in ``output`` in a single commit.

    The query triggers every ``interval``; without one, it processes all available data and stops.
    The batch ID is stored in the commit, which makes writes idempotent: if Spark replays a batch
    because the job stopped just after committing it, the tables are unchanged.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, output)
        last_committed_id = store.progress.get("batch_id", -1)
        if batch_id == last_committed_id + 1:
            with scratch_scope(), store.commit(batch_id=batch_id) as commit:
                process_batch(batch, commit)
        elif batch_id == last_committed_id:
            # Upstream stateful operators only commit their state when the batch is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            raise StoreError(
                f"{output} is at batch {last_committed_id}, but its checkpoint at {batch_id}"
            )

    has_checkpoint = Location(stream.sparkSession, get_checkpoint_path(output)).exists()
    if (
        "batch_id" in TableStore(stream.sparkSession, output).progress
        and not has_checkpoint
    ):
        raise StoreError(
            f"{output} has lost its checkpoint; start again in a new folder"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.trigger(**trigger)
        .outputMode(output_mode)
        .foreachBatch(commit_once)
    )
    with temporary_defaults(stream.sparkSession, BATCH_DEFAULTS):
        return writer.start(checkpointLocation=get_checkpoint_path(output))


def advance_watermark(
    commit: Commit, name: str, timestamp: datetime | None = None
) -> datetime:
    """Advance the named watermark to ``timestamp``, if given and later, and return its value."""
    stored_watermark = datetime.fromisoformat(
        commit.progress.get(name, datetime.min.isoformat())
    )
    watermark = max(stored_watermark, timestamp or stored_watermark)
    commit.progress[name] = watermark.isoformat()
    return watermark


def sum_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum all other columns."""
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in key]
    return df.groupBy(*key).agg(*sum_exprs)


def add_stored_totals(
    store: TableStore,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    *,
    stored: bool = False,
) -> DataFrame:
    """Sum the non-key columns of ``df`` by key and add the table's existing totals for those keys.

    See ``TableStore.matching`` for ``stored``.
    """
    combined = union_all([df, *store.matching(table, df, stored=stored)])
    return sum_by_key(combined.select(*df.columns), key)


def backfill(
    start: Callable[..., StreamingQuery],
    *history: DataFrame,
    min_waves: int = 3,
    wave_bytes: int | None = None,
) -> TableStore:
    """Replay historical data through a streaming job and return its output store.

    The tables are written to landing folders in arrival order, in waves of about ``wave_bytes``
    at most (default ``MAX_BATCH_BYTES``). Each wave is one micro-batch, so order is preserved
    across batches. ``start`` receives one stream per table and the keyword argument ``output``,
    and is called once per wave, like a scheduled job.
    """
    spark = history[0].sparkSession
    folder = create_scratch_folder(spark, "backfill")
    feeds = {f"{folder}/landing-{index}": df for index, df in enumerate(history)}
    size_bytes = sum(map(estimate_size_bytes, history))
    num_waves = max(min_waves, math.ceil(size_bytes / (wave_bytes or MAX_BATCH_BYTES)))
    streams_per_wave = (
        [
            read_folder_stream(spark, path, df.schema, _UNLIMITED_FILES_PER_TRIGGER)
            for path, df in feeds.items()
        ]
        for _ in land_in_waves(feeds, num_waves)
    )
    return _run_waves(
        spark,
        start,
        streams_per_wave,
        _estimate_shuffle_partitions(spark, size_bytes, num_waves),
    )


def backfill_in_place(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    path: str,
    schema: StructType,
    min_waves: int = 3,
) -> TableStore:
    """Like :func:`backfill`, for a Parquet table and a job that does not depend on arrival order.

    The stream reads the table's files directly, one wave per run, so no data is copied. Falls back
    to :func:`backfill` if the files cannot be split into at least ``min_waves`` waves.
    """
    history = spark.read.schema(schema).parquet(path)
    size_bytes = estimate_size_bytes(history)
    waves = group_files_into_waves(
        history, path, max(min_waves, math.ceil(size_bytes / MAX_BATCH_BYTES))
    )
    if len(waves) < min_waves:
        return backfill(start, history, min_waves=min_waves)
    streams_per_wave = (
        [_read_file_stream(history, path, file_names)]
        for file_names in accumulate(waves)
    )
    return _run_waves(
        spark,
        start,
        streams_per_wave,
        _estimate_shuffle_partitions(spark, size_bytes, len(waves)),
    )


def max_stateful_wave_bytes(spark: SparkSession) -> int:
    """Return the largest wave size that fits in memory across the session's shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) * BATCH_BYTES_PER_PARTITION


def _estimate_shuffle_partitions(spark: SparkSession, size: int, waves: int) -> int:
    """Estimate a partition count that suits both the full history and a single wave.

    Spark does not adjust the partition count of a stateful stream, so it must be chosen up front.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        size // _BYTES_PER_STATE_PARTITION,
        math.ceil(size / waves / BATCH_BYTES_PER_PARTITION),
    )


def _run_waves(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    arrivals: Iterable[Sequence[DataFrame]],
    partitions: int,
) -> TableStore:
    output = f"{create_scratch_folder(spark, 'backfill')}/output"
    for streams in arrivals:
        with temporary_defaults(spark, {_SHUFFLE_PARTITIONS_KEY: str(partitions)}):
            query = start(*streams, output=output)
        query.awaitTermination()
    return TableStore(spark, output)
