"""Store maintenance: compact small files for faster reads and expire snapshots to purge deleted rows."""

from dataclasses import replace
from math import ceil
from posixpath import dirname

from pyspark.sql import DataFrame

from tillworks.sources.files import FileSystem
from tillworks.sources.store import Change, Store, TableFiles

TARGET_FILE_BYTES = 128 << 20


def compact(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each table's small files towards the target size and apply its patches, in a single commit.

    Compacted files are sorted by the table's first column, so lookups by id can skip most of them.
    Small-file compaction skips partitioned tables, directories of large files and directories outside the store.
    """
    with store.writing:
        compacted = {
            name: _compact_table(store, name, target_bytes) for name in store.files
        }
        if changed := {
            name: files
            for name, files in compacted.items()
            if files != store.files[name]
        }:
            store.commit(Change(replace=changed))


def _compact_table(store: Store, name: str, target_bytes: int) -> TableFiles:
    table, spark = store.files[name], store.spark
    dir_sizes = {path: FileSystem(spark, path).bytes_in(path) for path in table.folders}

    def rewrite_sorted(df: DataFrame, paths: list[str]) -> TableFiles:
        num_partitions = max(1, ceil(sum(map(dir_sizes.get, paths)) / target_bytes))
        key = df.columns[0]
        return store.stage(
            name, df.repartitionByRange(num_partitions, key).sortWithinPartitions(key)
        )

    if table.patches:
        return rewrite_sorted(store[name], table.folders)
    managed_dirs = [
        path for path in table.folders if dirname(path) == f"{store.root}/{name}"
    ]
    file_counts = {
        path: len(TableFiles(table.ddl, [path]).read(spark).inputFiles())
        for path in managed_dirs
    }
    small_file_dirs = [
        path
        for path in managed_dirs
        if dir_sizes[path] < file_counts[path] * target_bytes / 2
    ]
    if sum(map(file_counts.get, small_file_dirs)) < 2:
        return table
    compacted = rewrite_sorted(
        replace(table, folders=small_file_dirs).read(spark), small_file_dirs
    )
    return replace(
        table,
        folders=[path for path in table.folders if path not in small_file_dirs]
        + compacted.folders,
    )


def expire_snapshots(store: Store, keep: int = 1) -> list[str]:
    """Expire all but the latest ``keep`` snapshots and delete directories that no retained snapshot references.

    Only paths written by this ``Store`` instance are deleted. Unreferenced paths from earlier runs are
    returned for their owner to delete. Readers and branches of an expired snapshot stop working.
    """
    if keep < 1:
        raise ValueError("The current snapshot must be kept")
    fs = FileSystem(store.spark, store.root)
    with store.writing:
        snapshots = store.snapshots()
        retained = [
            files
            for path in snapshots[-keep:]
            for files in store.read_snapshot(path)[0].values()
        ]
        live_dirs = {
            dirname(path) if files.partitioned_by else path
            for files in retained
            for path in files.all_folders
        }
        table_dirs = (f"{store.root}/{name}" for name in store.files)
        existing_dirs = {
            f"{table_dir}/{entry}"
            for table_dir in table_dirs
            for entry in fs.names_in(table_dir)
        }
        return sorted(
            store.remove_own(set(snapshots[:-keep]))
            | store.remove_own(existing_dirs - live_dirs)
        )


def rows_on_disk(store: Store, name: str) -> DataFrame:
    """Read all of a table's data files under the store root, including those not in the current snapshot."""
    table_dir = f"{store.root}/{name}"
    ddl = store.files[name].ddl
    if not FileSystem(store.spark, table_dir).names_in(table_dir):
        return TableFiles(ddl, []).read(store.spark)
    return store.spark.read.schema(ddl).parquet(table_dir, recursiveFileLookup=True)
