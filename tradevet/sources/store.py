"""Atomic commits for Parquet tables, so readers and restarted jobs never see partial results.

A job writes new Parquet folders, then a small versioned JSON manifest that lists every table's
folders and the job's progress. Changes are invisible until the manifest exists. Nothing is ever
overwritten or deleted: :meth:`TableStore.retired_folders` lists what can be cleaned up.
"""

import bisect
import copy
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradevet.errors import StoreError
from tradevet.functions.logic import null_to_false
from tradevet.operators.joins import is_simple_scan, join_on
from tradevet.operators.ordering import first_per_key
from tradevet.operators.sieve import (
    split_possible_duplicates,
    bloom_semi_join,
    bloom_anti_join,
)
from tradevet.parallel import run_concurrently
from tradevet.sources.files import Location
from tradevet.sources.key_ranges import prune_paths_by_key, write_range_partitioned
from tradevet.sources.scratch import (
    materialise,
    create_scratch_folder,
    write_and_read_back,
)

MAX_FOLDERS = 16
DELETED = "_deleted"
DESTINATION_COLUMN = "destination_table"
_SEQUENCE_COLUMN = "_sequence"


class _Table(TypedDict):
    schema: dict[str, Any]
    key: list[str]
    folders: list[str]


class TableStore:
    """A snapshot of the tables under a root folder, as of the latest commit when opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        manifest = self._marker(self.version).read_json() if self.version else {}
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._tables: dict[str, _Table] = manifest.get("tables", {})

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in a scratch folder, for runs whose output need not persist."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self, name: str, keys_of: DataFrame | None = None, *, with_deleted: bool = False
    ) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``keys_of``.

        When filtering, files whose key range contains none of those keys are pruned.
        """
        if name not in self:
            raise StoreError(f"{self.root} holds no table {name}")
        table = self._tables[name]
        base_folder, *delta_folders = table["folders"]
        if keys_of is not None:
            keys_df = keys_of.select(*table["key"]).distinct()
            lookup_keys_df = keys_df if keys_of.isLocal() else materialise(keys_df)
            df = self._latest(table, table["folders"], lookup_keys_df)
        elif table["key"] and delta_folders:
            # The base folder holds most of the table, so avoid shuffling its unchanged rows.
            base_df = self._scan(table, [base_folder])
            changes_df = self._scan(table, delta_folders)
            unchanged_df = bloom_anti_join(base_df, changes_df, table["key"])
            df = unchanged_df.unionByName(self._latest(table, delta_folders))
        else:
            df = self._scan(table, table["folders"])
        visible_df = df if with_deleted else df.filter(~null_to_false(F.col(DELETED)))
        return visible_df.drop(DELETED, _SEQUENCE_COLUMN)

    def matching(
        self, name: str, rows: DataFrame, *, stored: bool = False
    ) -> list[DataFrame]:
        """Return the latest stored row for each key in ``rows``, including tombstones, for a merge.

        The list holds one DataFrame, or is empty if the table does not exist yet. Set ``stored`` if
        ``rows`` is file-backed and unique by key, to skip deduplicating and materialising its keys.
        """
        if name not in self:
            return []
        if not stored:
            return [self.read(name, keys_of=rows, with_deleted=True)]
        table = self._tables[name]
        matched_df = self._latest(table, table["folders"], rows.select(*table["key"]))
        return [matched_df.drop(DELETED, _SEQUENCE_COLUMN)]

    def create_views(self) -> list[str]:
        """Register each table as a temporary view and return the view names."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)
        return sorted(self._tables)

    def retired_folders(self) -> list[str]:
        """List folders left by old versions and aborted runs. Call only while no job is writing."""
        active_folders = {
            f.split("/")[0] for table in self._tables.values() for f in table["folders"]
        }
        all_folders = Location(self.spark, f"{self.root}/tables").names()
        return [
            self._path(folder) for folder in all_folders if folder not in active_folders
        ]

    def has_applied(self, delivery: str) -> bool:
        """Return whether the given delivery has already been committed."""
        return delivery in self.progress.get("deliveries", [])

    @contextmanager
    def commit(
        self, delivery: str | None = None, **progress: Any
    ) -> Iterator["Commit"]:
        """Atomically publish all writes made in the block, or nothing if the block fails.

        The delivery name and any other progress are recorded in the same commit.
        """
        if delivery is not None:
            progress["deliveries"] = [*self.progress.get("deliveries", []), delivery]
        transaction = Commit(
            self, copy.deepcopy(self._tables), {**self.progress, **progress}
        )
        yield transaction
        version = self.version + 1
        manifest_file = self._marker(version)
        if manifest_file.exists():
            raise StoreError(f"another job has changed {self.root} in the meantime")
        manifest_file.write_json(
            {"progress": transaction.progress, "tables": transaction.tables}
        )
        self.version, self.progress, self._tables = (
            version,
            transaction.progress,
            transaction.tables,
        )

    def _marker(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:012d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, as streams commit too often to list."""
        upper_bound = 1
        while self._marker(upper_bound).exists():
            upper_bound *= 2
        versions = range(1, upper_bound)
        return bisect.bisect_left(
            versions, True, key=lambda v: not self._marker(v).exists()
        )

    def _path(self, folder: str) -> str:
        return f"{self.root}/tables/{folder}"

    def _scan(
        self, table: _Table, folders: Sequence[str], wanted: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        reader = self.spark.read.schema(
            schema.add(DELETED, "boolean").add(_SEQUENCE_COLUMN, "integer")
        )
        paths = [self._path(folder) for folder in folders]
        if wanted is None:
            return reader.parquet(*paths)
        df = reader.parquet(*prune_paths_by_key(wanted, table["key"][0], paths))
        if is_simple_scan(wanted):
            return bloom_semi_join(df, wanted, table["key"])
        # In-memory key sets are small, so join them directly without scratch files.
        return join_on(df, wanted, table["key"], "left_semi", null_safe=True)

    def _latest(
        self, table: _Table, folders: Sequence[str], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key in the folders, including tombstones."""
        df = self._scan(table, folders, wanted)
        if len(folders) == 1:
            return df
        deduplicate = partial(
            first_per_key, keys=table["key"], order=[F.desc(_SEQUENCE_COLUMN)]
        )
        if wanted is not None:
            return deduplicate(df)
        unique_df, possible_duplicates_df = split_possible_duplicates(df, table["key"])
        return unique_df.unionByName(deduplicate(possible_duplicates_df))


class Commit:
    """Uncommitted changes to a store. Different tables may be written concurrently.

    Each write returns its rows read back from the new files, for use in downstream steps.
    Keyed rows are range-partitioned by key, so that lookups open few files. Disable
    ``regroup`` when that shuffle would cost more than scanning extra files.
    """

    def __init__(
        self, store: TableStore, tables: dict[str, _Table], progress: dict[str, Any]
    ):
        self.store = store
        self.tables = tables
        self.progress = progress

    def replace(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        *,
        regroup: bool = True,
    ) -> DataFrame:
        """Replace the table's contents with the rows. Provide a key to support later upserts."""
        return self._write(name, rows, key, [], regroup)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Replace several tables, writing them concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return run_concurrently(self.store.spark, writes)

    def append_split(
        self, rows: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named in its ``DESTINATION_COLUMN``, in a single pass.

        ``columns_by_table`` maps each table to the input columns that make up its schema.
        """
        folder = f"split-{uuid.uuid4().hex}"
        rows.write.partitionBy(DESTINATION_COLUMN).parquet(self.store._path(folder))
        for name, table_columns in columns_by_table.items():
            partition_folder = f"{folder}/{DESTINATION_COLUMN}={name}"
            Location(self.store.spark, self.store._path(partition_folder)).make_folder()
            schema = StructType(
                [rows.schema[column] for column in table_columns]
            ).jsonValue()
            folders = [*self._compacted_folders(name), partition_folder]
            self.tables[name] = _Table(schema=schema, key=[], folders=folders)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append the rows to an unkeyed table, creating it if needed."""
        return self._write(name, rows, (), self._compacted_folders(name))

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], *, regroup: bool = True
    ) -> DataFrame:
        """Upsert rows using null-safe key matching. The key must be unique within ``rows``.

        Only these rows are written. A row with ``DELETED`` set to true is a tombstone: it hides its
        key from readers, but is retained so that late-arriving data can be compared against it.
        """
        return self._write(name, rows, key, self._compacted_folders(name), regroup)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without moving its files, replacing any table named ``new_name``."""
        self.tables[new_name] = self.tables.pop(name)

    def withdraw(self, name: str) -> None:
        """Drop a table from the manifest, if present, without deleting its files."""
        self.tables.pop(name, None)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        retained_folders: list[str],
        regroup: bool = True,
    ) -> DataFrame:
        folder = f"{name}-{uuid.uuid4().hex}"
        path = self.store._path(folder)
        if key:
            sequenced_df = rows.withColumn(
                _SEQUENCE_COLUMN, F.lit(len(retained_folders))
            )
            written_df = write_range_partitioned(
                sequenced_df, key[0], path, regroup=regroup
            )
        else:
            written_df = write_and_read_back(rows, path)
        written_df = written_df.drop(DELETED, _SEQUENCE_COLUMN)
        schema = written_df.schema.jsonValue()
        self.tables[name] = _Table(
            schema=schema, key=list(key), folders=[*retained_folders, folder]
        )
        return written_df

    def _compacted_folders(self, name: str) -> list[str]:
        """Return the table's folders, compacting the newest ones if ``MAX_FOLDERS`` is reached.

        An older folder is compacted only once the newer ones total at least half its size, so each
        row is rewritten a logarithmic number of times.
        """
        table = self.tables.get(name)
        folders = table["folders"] if table else []
        if len(folders) < MAX_FOLDERS:
            return folders
        sizes = [
            Location(self.store.spark, self.store._path(f)).size() for f in folders
        ]
        merge_start = len(folders) - 2
        while merge_start > 0 and sizes[merge_start - 1] <= 2 * sum(
            sizes[merge_start:]
        ):
            merge_start -= 1
        merge = self.store._latest if table["key"] else self.store._scan
        self._write(
            name,
            merge(table, folders[merge_start:]),
            table["key"],
            folders[:merge_start],
        )
        return self.tables[name]["folders"]
