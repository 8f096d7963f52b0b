"""A directory of Parquet tables with atomic multi-table commits.

A store starts as a plain directory of extracts, one ``NAME.parquet`` per table. Jobs never modify
existing files. They write new directories, followed by a small JSON snapshot that lists the
directories of every table::

    <root>/<table>/<unique name>/part-*.parquet
    <root>/_snapshots/0000000001.json

Readers use the latest snapshot, so partial writes from a failed job are never visible, and appending
to a table does not copy it. Only one ``Store`` instance may write to a directory at a time. ``upkeep``
compacts accumulated small files and expires old snapshots.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from contextvars import Context
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import groupby
from posixpath import basename, dirname
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillworks.session import hint_shuffle_join, run_concurrently, apply_job_settings
from tillworks.sources.files import FileSystem
from tillworks.sources.schema import DECLARED_TABLES, TABLES
from tillworks.sources.scratch import (
    discarding_intermediates,
    create_empty_df,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# A task that needs fewer open files than this limit writes its partitions without sorting first.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maps each listener name to a store root and its post-commit callback.
_commit_listeners: dict[object, tuple[str, Callable[["Store"], None]]] = {}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table's files or has the wrong type."""


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data directories, which are named ``column=value`` if ``partitioned_by`` is set.

    ``patches`` holds uncompacted merge-on-read updates. Each patch row has a sequence number in ``_turn``.
    """

    ddl: str
    folders: list[str]
    partitioned_by: str | None = None
    patches: "TableFiles | None" = None

    @classmethod
    def from_json(cls, entry: dict) -> "TableFiles":
        return cls(
            **entry | {"patches": entry.get("patches") and cls(**entry["patches"])}
        )

    @property
    def all_folders(self) -> list[str]:
        return self.folders + (self.patches.folders if self.patches else [])

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.patches:
            return self._unpatched(spark)
        patches = self.patches.read(spark)
        key, *columns = patches.drop("_turn").columns
        latest_values = (
            max_by(name, when(isnotnull(name), col("_turn"))).alias(name)
            for name in columns
        )
        return _apply_patch(
            self._unpatched(spark),
            hint_shuffle_join(patches.groupBy(key).agg(*latest_values)),
        )

    def _unpatched(self, spark: SparkSession) -> DataFrame:
        if not self.folders:
            return create_empty_df(spark, self.ddl)
        if not self.partitioned_by:
            return spark.read.schema(self.ddl).parquet(*self.folders)
        paths_by_base = groupby(sorted(self.folders), dirname)
        dfs = (
            spark.read.schema(self.ddl).option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base
        )
        return reduce(DataFrame.unionByName, dfs).select(
            *StructType.fromDDL(self.ddl).names
        )

    def partitions(self) -> dict[str, str]:
        """Map each partition value to its directory."""
        return {path.rpartition("=")[2]: path for path in self.folders}


@dataclass(frozen=True)
class Change:
    """Table replacements, appends and patches to commit together, with progress markers in ``marks``.

    A patch has the table's id column first, with unique ids, then the columns to update. Nulls leave existing
    values unchanged. A patch with all of the table's columns is an upsert: it also inserts new ids.
    """

    replace: Mapping[str, DataFrame | TableFiles] = field(default_factory=dict)
    append: Mapping[str, DataFrame | TableFiles] = field(default_factory=dict)
    patch: Mapping[str, DataFrame] = field(default_factory=dict)
    marks: Mapping[str, object] = field(default_factory=dict)


class Store:
    """The tables under ``root`` as of the latest snapshot. Use ``store[name]`` to read a table.

    If ``root`` is omitted, an empty store is created in the scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root or new_scratch_path(spark, "store"))
        self.spark = apply_job_settings(spark)
        self._system = FileSystem(spark, root)
        self.root = self._system.qualified(root)
        self.version = 0
        self.marks: dict[str, object] = {}
        self.files: dict[str, TableFiles] = {}
        self.writing = RLock()
        self._made: set[str] = set()
        self._scanned_ids: dict[str, tuple[set[str], int | None]] = {}
        self._open()

    def __contains__(self, name: str) -> bool:
        return name in self.files

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self.files[name].read(self.spark)

    def get(self, name: str, ddl: str | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet. Undeclared tables need ``ddl``."""
        return (
            self[name]
            if name in self
            else create_empty_df(self.spark, ddl or DECLARED_TABLES[name].ddl)
        )

    def shop_tables(self) -> dict[str, DataFrame]:
        """Return the shop tables present in the store, in dependency order (parents first)."""
        return {name: self[name] for name in TABLES if name in self}

    def checked(self, name: str) -> DataFrame:
        """Read a declared table, validating that its files contain every column with the expected type."""
        df = self[name]
        expected_df = create_empty_df(self.spark, self.files[name].ddl)
        actual_types = dict(
            self.spark.read.parquet(*self.files[name].folders, mergeSchema=True).dtypes
        )
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in expected_df.dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
        return df

    def highest_id(self, name: str) -> int:
        """Return the id high-water mark of a declared table, or 0. Later calls scan only new directories.

        The last file's maximum id is used as a lower bound to enable data skipping in the other files.
        """
        files = self.files.get(name, TableFiles(DECLARED_TABLES[name].ddl, []))
        scanned_dirs, max_id = self._scanned_ids.get(name, (set(), None))
        new_df = TableFiles(
            files.ddl, [path for path in files.folders if path not in scanned_dirs]
        ).read(self.spark)
        id_col = col(DECLARED_TABLES[name].id)
        file_paths = new_df.inputFiles()
        if max_id is None and len(file_paths) > 1:
            last_file_df = new_df.filter(
                col("_metadata.file_name") == basename(max(file_paths))
            )
            max_id = last_file_df.agg(F.max(id_col)).first()[0]
        candidates = new_df if max_id is None else new_df.filter(id_col > max_id)
        max_id = candidates.agg(
            greatest(F.max(id_col), lit(max_id).cast("bigint"))
        ).first()[0]
        self._scanned_ids[name] = (set(files.folders), max_id)
        return max_id or 0

    def edition(self, names: Collection[str]) -> str:
        """Return a fingerprint that changes whenever a file in these tables is added, removed or rewritten."""
        paths = [path for name in names for path in self.files[name].all_folders]
        if not paths:
            return "empty"
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def follow(self, name: object, callback: Callable[["Store"], None]) -> None:
        """Run ``callback`` after each commit this process makes to this root, replacing any listener named ``name``."""
        _commit_listeners[name] = (self.root, callback)

    def branch(self, root: str | None = None, without: Collection[str] = ()) -> "Store":
        """Return a branch of this store that writes under ``root`` and excludes the tables in ``without``.

        If ``root`` already has snapshots, the branch resumes from the latest one.
        """
        branch_store = Store(self.spark, root)
        if (branch_store.root, branch_store.version) == (
            self.root,
            self.version,
        ) and not without:
            return self
        if not branch_store.version:
            branch_store.files = {
                name: files for name, files in self.files.items() if name not in without
            }
            branch_store.marks = dict(self.marks)
        return branch_store

    def stage(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableFiles:
        """Write a DataFrame to a new directory. The files become visible to readers once committed."""
        path = f"{self.root}/{name}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        self._made.add(path)
        ddl = _get_schema_ddl(df)
        if not partition_by:
            return TableFiles(ddl, [path])
        partitions = [
            entry
            for entry in self._system.names_in(path)
            if entry.startswith(f"{partition_by}=")
        ]
        return TableFiles(
            ddl, [f"{path}/{entry}" for entry in partitions], partition_by
        )

    def stage_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, TableFiles]:
        """Stage a small number of tables in a single write, routing each row to its ``target_table``.

        The files contain every column of ``df``, but each table is read with only those in ``columns_by_table``.
        """
        write_id = uuid4().hex
        temp_dir = f"{self.root}/_drafts/{write_id}"
        previous_limit = self.spark.conf.get(OPEN_FILES_SETTING)
        self.spark.conf.set(OPEN_FILES_SETTING, len(columns_by_table) + 1)
        try:
            df.withColumn("table", target_table).write.parquet(
                temp_dir, partitionBy="table"
            )
        finally:
            self.spark.conf.set(OPEN_FILES_SETTING, previous_limit)

        staged = {}
        partitions = self._system.names_in(temp_dir)
        for name, columns in columns_by_table.items():
            path = f"{self.root}/{name}/{write_id}"
            ddl = _get_schema_ddl(df.select(*columns))
            if f"table={name}" in partitions:
                self._system.move(f"{temp_dir}/table={name}", path)
                self._made.add(path)
                staged[name] = TableFiles(ddl, [path])
            else:
                staged[name] = self.stage(name, create_empty_df(self.spark, ddl))
        self._system.remove(temp_dir)
        return staged

    def stage_partitions(
        self, name: str, df: DataFrame, date_col: str, dates: Collection[date] | None
    ) -> TableFiles:
        """Stage a table partitioned by ``date_col``, replacing the partitions for ``dates``, or all if it is None.

        Rebalancing gives each partition as many well-sized files as it needs, each written by a separate task.
        """
        existing = (
            self.files[name].partitions() if name in self and dates is not None else {}
        )
        retained_paths = [
            path
            for value, path in existing.items()
            if date.fromisoformat(value) not in dates
        ]
        rewritten = self.stage(name, df.hint("rebalance", date_col), date_col)
        return TableFiles(rewritten.ddl, retained_paths + rewritten.folders, date_col)

    def commit(self, change: Change, deferred: bool = False) -> None:
        """Write all tables in a change, then publish them atomically in a new snapshot.

        By default, a patch rewrites its table (copy-on-write). With ``deferred``, only the patch is written,
        and readers apply it until the next compaction (merge-on-read).
        """
        table_data = {**change.replace, **change.append}
        deferred_tables = set()
        for name, patch in change.patch.items():
            if name in self and len(patch.columns) == len(
                StructType.fromDDL(self.files[name].ddl)
            ):
                patch = patch.withColumn("_adds", lit(True))
            if deferred and name in self:
                deferred_tables.add(name)
                prior_patches = self.files[name].patches
                table_data[name] = patch.withColumn(
                    "_turn", lit(len(prior_patches.folders) if prior_patches else 0)
                )
            else:
                table_data[name] = (
                    _apply_patch(self[name], patch) if name in self else patch
                )
        unstaged = [
            name for name, data in table_data.items() if isinstance(data, DataFrame)
        ]
        staged = table_data | run_concurrently(
            self.spark, lambda name: self.stage(name, table_data[name]), unstaged
        )
        with self.writing:
            for name in change.append:
                staged[name] = self._extended(self.files.get(name), staged[name])
            for name in deferred_tables:
                table = self.files[name]
                staged[name] = replace(
                    table, patches=self._extended(table.patches, staged[name])
                )
            self._publish(self.files | staged, self.marks | dict(change.marks))
            log.info(
                "Published version %d of %s, changing %s",
                self.version,
                self.root,
                sorted(staged),
            )

    def update(
        self,
        build_change: Callable[..., Change],
        *inputs: object,
        marks: Mapping | None = None,
        deferred: bool = False,
    ) -> None:
        """Run ``build_change(store, *inputs)`` and commit the result with any extra ``marks``, under the write lock.

        Intermediate results materialized for the change are deleted afterwards.
        """
        with self.writing, discarding_intermediates(self.spark):
            change = build_change(self, *inputs)
            self.commit(
                replace(change, marks={**change.marks, **(marks or {})}), deferred
            )

    def snapshots(self) -> list[str]:
        """Return the snapshot file paths, oldest first."""
        snapshot_dir = f"{self.root}/_snapshots"
        return [
            f"{snapshot_dir}/{name}"
            for name in self._system.names_in(snapshot_dir)
            if name.endswith(".json")
        ]

    def read_snapshot(
        self, path: str
    ) -> tuple[dict[str, TableFiles], dict[str, object]]:
        """Read the table metadata and progress markers from a snapshot file."""
        snapshot = json.loads(self._system.read_text(path))
        return {
            name: TableFiles.from_json(table)
            for name, table in snapshot["tables"].items()
        }, snapshot["marks"]

    def remove_own(self, paths: Collection[str]) -> set[str]:
        """Delete the directories and snapshot files in ``paths`` that this instance wrote, and return the rest."""
        owned_paths = [path for path in self._made.copy() if path in paths]
        for path in owned_paths:
            self._system.remove(path)
            self._made.remove(path)
        return set(paths).difference(owned_paths)

    def _publish(self, files: dict[str, TableFiles], marks: dict[str, object]) -> None:
        path = f"{self.root}/_snapshots/{self.version + 1:010d}.json"
        snapshot = {
            "tables": {name: asdict(table) for name, table in files.items()},
            "marks": marks,
        }
        self._system.create_text(path, json.dumps(snapshot))
        self._made.add(path)
        self.files, self.marks, self.version = files, marks, self.version + 1
        for root, callback in list(_commit_listeners.values()):
            if root == self.root:
                # Use a fresh context so data the listener materializes survives this change's cleanup.
                Context().run(callback, self)

    def _extended(self, files: TableFiles | None, new_files: TableFiles) -> TableFiles:
        """Combine two sets of files into one table. Where column types differ, Spark reads both as the wider type."""
        if files is None:
            return new_files
        union_df = create_empty_df(self.spark, files.ddl).unionByName(
            create_empty_df(self.spark, new_files.ddl), allowMissingColumns=True
        )
        return TableFiles(
            _get_schema_ddl(union_df),
            files.folders + new_files.folders,
            patches=files.patches,
        )

    def _open(self) -> None:
        if snapshots := self.snapshots():
            self.version = int(basename(snapshots[-1]).removesuffix(".json"))
            self.files, self.marks = self.read_snapshot(snapshots[-1])
        else:
            entries = self._system.names_in(self.root)
            self.files = {
                name: TableFiles(table.ddl, [f"{self.root}/{name}.parquet"])
                for name, table in DECLARED_TABLES.items()
                if f"{name}.parquet" in entries
            }


def _apply_patch(df: DataFrame, patch: DataFrame) -> DataFrame:
    """Update matching rows with the patch's non-null values, and insert new ids where ``_adds`` is true."""
    key, *columns = patch.drop("_adds").columns
    updates = patch.withColumnsRenamed({name: f"_new_{name}" for name in columns})
    if "_adds" in patch.columns:
        joined_df = (
            df.withColumn("_stored", lit(True))
            .join(updates, key, "full")
            .filter("_stored OR _adds")
        )
    else:
        joined_df = df.join(updates, key, "left")
    return joined_df.withColumns(
        {name: coalesce(f"_new_{name}", name) for name in columns}
    ).select(*df.columns)


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)


def open_store(spark: SparkSession, source: str | Store) -> Store:
    """Open the store at a path. An existing ``Store`` is returned as is, so several jobs can share a snapshot."""
    return source if isinstance(source, Store) else Store(spark, source)
