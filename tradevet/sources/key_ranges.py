"""Range-partitioned Parquet folders with min/max key statistics for file pruning.

Trade IDs are sequential, and a delivery mostly references recent ones. Each file's minimum and
maximum key are stored in a small sidecar file, with at most one entry per write task.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import count_below
from tradevet.sources.files import COMPACT_CODEC, Location
from tradevet.sources.scratch import write_and_read_back

_RANGES_FILE = "_key_ranges.json"


def _to_sortable_string(key: str) -> Column:
    """Cast the key to a non-null string that sorts identically in Spark and Python."""
    return F.coalesce(F.col(key).cast("string"), F.lit(""))


def write_range_partitioned(
    df: DataFrame, key: str, path: str, *, regroup: bool = True
) -> DataFrame:
    """Write the DataFrame to a new folder, range-partitioned by key, and read it back.

    If ``regroup`` is false, the shuffle is skipped and the files' key ranges may overlap.
    """
    partitioned_df = df.repartitionByRange(_to_sortable_string(key)) if regroup else df
    written_df = write_and_read_back(partitioned_df, path, COMPACT_CODEC)
    if len(written_df.inputFiles()) > 1:
        grouped_by_file = written_df.groupBy("_metadata.file_name")
        ranges_df = grouped_by_file.agg(
            F.min(_to_sortable_string(key)), F.max(_to_sortable_string(key))
        )
        Location(df.sparkSession, f"{path}/{_RANGES_FILE}").write_json(
            ranges_df.collect()
        )
    return written_df


def prune_paths_by_key(
    keys_df: DataFrame, key: str, folders: Sequence[str]
) -> list[str]:
    """Return the files whose range contains a lookup key, plus folders without key statistics."""
    paths, ranges = [], []
    for folder in folders:
        ranges_file = Location(keys_df.sparkSession, f"{folder}/{_RANGES_FILE}")
        if ranges_file.exists():
            ranges += [
                (f"{folder}/{name}", low, high)
                for name, low, high in ranges_file.read_json()
            ]
        else:
            paths.append(folder)
    if not ranges:
        return paths

    # To test a range, it is enough to check the largest lookup key at or below its upper bound.
    upper_bounds = sorted({high for *_, high in ranges})
    bucket = count_below(
        F.from_json(F.lit(json.dumps(upper_bounds)), "array<string>"),
        _to_sortable_string(key),
    )
    bucket_max_df = keys_df.groupBy(bucket).agg(F.max(_to_sortable_string(key)))
    max_keys = sorted(max_key for _, max_key in bucket_max_df.collect())
    for path, low, high in ranges:
        index = bisect_left(max_keys, low)
        if index < len(max_keys) and max_keys[index] <= high:
            paths.append(path)
    return paths
