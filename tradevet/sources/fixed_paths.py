"""Table publishing at fixed paths, for dashboards and other readers that do not use a manifest.

New tables are first written to a staging folder. All old tables are then archived before the new
ones are moved in, so a table may be briefly missing, but readers never see a partial table or a mix
of two runs. Nothing is deleted; :func:`list_stale_folders` lists what can be cleaned up.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradevet.parallel import run_concurrently
from tradevet.sources.csv_tables import write_csv
from tradevet.sources.files import COMPACT_CODEC, Location

PARQUET_DIR = "published"
CSV = "exports"

_DRAFTS_DIR = "drafts"
_RETIRED_DIR = "retired"


def publish_parquet(tables: Mapping[str, DataFrame], output: str) -> dict[str, str]:
    """Replace ``output/published/<name>`` with each table as plain Parquet; return the paths."""
    return _replace_tables(
        tables,
        output,
        PARQUET_DIR,
        lambda df, path: df.write.parquet(path, compression=COMPACT_CODEC),
    )


def publish_csv(tables: Mapping[str, DataFrame], output: str) -> dict[str, str]:
    """Replace ``output/exports/<name>`` with each table as CSV with headers; return the paths."""
    return _replace_tables(tables, output, CSV, write_csv)


def register_published_tables(spark: SparkSession, output: str) -> list[str]:
    """Register each published Parquet table as a temporary view and return the view names."""
    names = Location(spark, f"{output}/{PARQUET_DIR}").names()
    for name in names:
        spark.read.parquet(f"{output}/{PARQUET_DIR}/{name}").createOrReplaceTempView(
            name
        )
    return names


def list_stale_folders(spark: SparkSession, output: str) -> list[str]:
    """List the folders left by replaced tables and by runs that aborted before publishing."""
    parents = (f"{output}/{folder}" for folder in (_RETIRED_DIR, _DRAFTS_DIR))
    return [
        f"{parent}/{name}"
        for parent in parents
        for name in Location(spark, parent).names()
    ]


def _replace_tables(
    tables: Mapping[str, DataFrame],
    output: str,
    folder: str,
    write_table: Callable[[DataFrame, str], None],
) -> dict[str, str]:
    spark = next(iter(tables.values())).sparkSession
    run_id = uuid.uuid4().hex[:12]
    paths = {name: f"{output}/{folder}/{name}" for name in tables}
    staging_paths = {
        name: f"{output}/{_DRAFTS_DIR}/{folder}-{name}-{run_id}" for name in tables
    }
    run_concurrently(
        spark,
        [partial(write_table, df, staging_paths[name]) for name, df in tables.items()],
    )
    for name, path in paths.items():
        if (previous_table := Location(spark, path)).exists():
            previous_table.move_to(f"{output}/{_RETIRED_DIR}/{folder}-{name}-{run_id}")
    for name, path in paths.items():
        Location(spark, staging_paths[name]).move_to(path)
    return paths
