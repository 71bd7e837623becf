"""Parquet tables with atomic multi-table commits.

Data is only ever written to new folders. A commit is a small JSON manifest that lists the folders
of every table, so readers see all of a run or none of it, output from an aborted run is never
read, and a DataFrame stays valid while later runs commit::

    <warehouse>/_commits/0000000007.json
    <warehouse>/fact_table/<write id>/part=201207/*.parquet

Tables are merge-on-read. A merge adds one folder with its rows for all existing partitions, and one
with tombstones for the rows they replace, which readers filter out until ``compact`` removes them.

A job can delete the superseded folders that it wrote itself; nothing else is ever deleted. Jobs
that write different tables can run concurrently; if two write the same table, the second commit
fails with a conflict. Across applications, this requires a file system whose rename never
overwrites, such as HDFS.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import replace
from functools import partial
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.changes import compute_net_change
from tillhouse.operators.sieve import (
    KeyFilter,
    PartitionSplitter,
    RowFilter,
    can_broadcast,
)
from tillhouse.session import small_tasks
from tillhouse.sources.folder import Folder
from tillhouse.sources.scratch import Scratch
from tillhouse.tables import PARTITION_COLUMN, Table

_UNPARTITIONED = "all"
# The partition value of a merge's output folder, which is shared by several partitions.
_SHARED_PARTITION = -1
# Hidden column with the sequence number of the table write that stored each row.
_WRITE_NUMBER_COLUMN = "write_no"
# Compresses hex hashes, which make up most of a fact row, to half the size of the default codec.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_COMMIT_LOCK = Lock()


class CommitConflictError(RuntimeError):
    """Another job changed the same table first. Nothing was published; run the job again."""


class MergeResult(NamedTuple):
    """The existing rows that a merge replaced, and the rows that it wrote."""

    replaced: DataFrame
    written: DataFrame


class Snapshot:
    """The state of the warehouse at one commit.

    ``folders`` maps table and partition to data folders. ``marks`` holds job progress, such as
    the last run time or streaming batch, so that it commits atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        version: int,
        folders: dict,
        marks: dict,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.folders: dict[str, dict[str, list[str]]] = folders
        self.marks: dict[str, int] = marks

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def partitions(self, table: Table) -> list[int]:
        """List the non-empty partitions of a partitioned table."""
        return sorted(map(int, self.folders.get(table.name, ())))

    def writes(self, table: Table) -> int:
        """Return the number of writes to a table, excluding compactions."""
        return self.marks.get(f"{table.name}_writes", int(self.has(table)))

    def read(
        self,
        table: Table,
        partitions: Iterable[int] | None = None,
        sift: RowFilter | None = None,
    ) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written is empty.

        ``sift`` filters rows by key during the scan, before any shuffle.
        """
        table_folders = self.folders.get(table.name, {})
        selected = list(table_folders if partitions is None else map(str, partitions))
        with_tombstones = [
            part for part in selected if self.folders_of(_replaced(table).name, [part])
        ]
        without_tombstones = [part for part in selected if part not in with_tombstones]
        df = self._scan(table, without_tombstones)
        df = sift(df) if sift else df
        return (
            df.union(self._without_replaced(table, with_tombstones, sift))
            if with_tombstones
            else df
        )

    def counts(
        self,
        table: Table,
        group_by: Sequence[str] = (),
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Return the ``row_count`` of each group that has rows in the output of ``read``.

        Each replaced row is also stored as a tombstone, so it can be subtracted without a join.
        """
        table_folders = self.folders.get(table.name, {})
        selected = list(table_folders if partitions is None else map(str, partitions))
        tombstones_df = self._scan(_replaced(table), selected)
        written_df = self._scan(table, selected)
        return compute_net_change(
            tombstones_df, written_df, group_by, {"row_count": "1"}
        )

    def read_appended(self, table: Table, since: "Snapshot") -> DataFrame:
        """Read the rows appended to a table since an earlier snapshot."""
        current, previous = (
            set(snapshot.folders_of(table.name)) for snapshot in (self, since)
        )
        if not previous <= current:
            raise ValueError(
                f"{table.name} was rewritten after version {since.version}"
            )
        return self._read(table, sorted(current - previous))

    def data_files(self, table: Table) -> int:
        """Count a table's data files, including those that no commit references."""
        names = filter(self.root.exists, (table.name, _replaced(table).name))
        if not (locations := list(map(self._location, names))):
            return 0
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.load(locations, "binaryFile").count()

    def folders_of(
        self, table_name: str, partitions: Iterable[int] | None = None
    ) -> list[str]:
        table_folders = self.folders.get(table_name, {})
        selected = table_folders if partitions is None else map(str, partitions)
        return list(
            dict.fromkeys(
                folder for part in selected for folder in table_folders.get(part, ())
            )
        )

    def _without_replaced(
        self, table: Table, partitions: list[str], sift: RowFilter | None
    ) -> DataFrame:
        versioned_table = replace(
            table, columns={**table.columns, _WRITE_NUMBER_COLUMN: "bigint"}
        )
        df = self._scan(versioned_table, partitions)
        tombstone_count = self.marks[f"{table.name}_replaced_rows"]
        tombstones_df = self._scan(_replaced(versioned_table), partitions)
        tombstones_df = (sift(tombstones_df) if sift else tombstones_df).select(
            *table.key, _WRITE_NUMBER_COLUMN
        )
        conditions = [f"stored.{name} <=> gone.{name}" for name in table.key]
        conditions.append(
            f"coalesce(stored.{_WRITE_NUMBER_COLUMN}, 0) <= gone.{_WRITE_NUMBER_COLUMN}"
        )

        def apply_tombstones(stored_df: DataFrame) -> DataFrame:
            keys_df = tombstones_df.hint(
                "broadcast" if can_broadcast(tombstone_count) else "merge"
            ).alias("gone")
            return stored_df.alias("stored").join(
                keys_df, F.expr(" AND ".join(conditions)), "left_anti"
            )

        df = sift(df) if sift else df
        if can_broadcast(tombstone_count):
            return apply_tombstones(df).drop(_WRITE_NUMBER_COLUMN)
        key_filter = KeyFilter(
            tombstones_df.drop(_WRITE_NUMBER_COLUMN), tombstone_count
        )
        return (
            key_filter.failing(df)
            .union(apply_tombstones(key_filter.passing(df)))
            .drop(_WRITE_NUMBER_COLUMN)
        )

    def _scan(self, table: Table, partitions: list[str]) -> DataFrame:
        folders = self.folders_of(table.name, partitions)
        other_partitions = self.folders.get(table.name, {}).keys() - set(partitions)
        df = self._read(table, folders)
        if set(folders).isdisjoint(self.folders_of(table.name, other_partitions)):
            return df
        return df.filter(f"{table.partition} IN ({', '.join(partitions)})")

    def _read(self, table: Table, folders: Iterable[str]) -> DataFrame:
        locations = list(map(self._location, folders))
        if not locations:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(*locations)

    def _location(self, folder: str) -> str:
        is_external = ":/" in folder
        return folder if is_external else f"{self.root.location}/{folder}"


class Transaction(Snapshot):
    """A set of writes that are visible only to this transaction until it commits.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        folders = deepcopy(base.folders)
        marks = dict(base.marks)
        super().__init__(base.spark, base.root, base.version, folders, marks)
        self.new_folders: list[str] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and return it as stored."""
        all_partitions = list(self.folders.get(table.name, ()))
        return self._store(table, df, self._next_write(table), drop=all_partitions)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        return self._store(table, df, self._next_write(table))

    def adopt(self, table: Table, location: str) -> None:
        """Idempotently add existing Parquet data to an unpartitioned table without copying it."""
        location = Folder(self.spark, location).location
        if location not in self.folders_of(table.name):
            self.folders.setdefault(table.name, {}).setdefault(
                _UNPARTITIONED, []
            ).append(location)

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        defaults: Mapping[str, Column] | None = None,
        lookup_condition: str = "true",
    ) -> MergeResult:
        """Merge ``source_df`` into a partitioned table by key, writing only the affected keys.

        ``resolve(matched_df, source_df)`` receives the existing rows that match a source key and
        returns their replacements. The key must determine the partition of those existing rows.
        ``defaults`` fill in nulls at write time, so those values skip the layout step.
        Rows that fail the SQL ``lookup_condition`` are known to be new and aren't looked up.
        """
        empty_df = table.empty(self.spark)
        existing_partitions = self.partitions(table)
        if not existing_partitions:
            return MergeResult(
                empty_df, self.append(table, resolve(empty_df, source_df))
            )
        splitter = PartitionSplitter(
            source_df, table.key, table.partition, existing_partitions, lookup_condition
        )
        if not splitter.partitions:
            return MergeResult(empty_df, empty_df)
        sharing = [
            str(part) for part in splitter.partitions if part in existing_partitions
        ]
        store = partial(self._store, sharing=sharing, defaults=defaults)
        matched_df = splitter.matching(partial(self.read, table))
        count_key = f"{table.name}_replaced_rows"
        previous_count = (
            self.marks[count_key] if self.partitions(_replaced(table)) else 0
        )
        replaced_df = store(_replaced(table), matched_df, self.writes(table))
        self.marks[count_key] = previous_count + replaced_df.count()
        written_df = store(
            table, resolve(replaced_df, source_df), self._next_write(table)
        )
        return MergeResult(replaced_df, written_df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing existing ones with the same key. Expects one row per key."""
        if not self.partitions(table):
            self.replace(table, df)
            return
        with Scratch(self.spark) as scratch:
            self.merge(
                table, scratch.store(table.conform(df)), lambda _, source_df: source_df
            )

    def compact(self, table: Table) -> list[int]:
        """Rewrite the partitions fragmented by merges and return their partition values.

        The data is unchanged, and a compacted partition is skipped until the next merge into it.
        """
        table_names = (table.name, _replaced(table).name)
        fragmented = [
            part
            for part in (self.partitions(table) if table.partition else ())
            if sum(len(self.folders_of(name, [part])) for name in table_names) > 1
        ]
        if fragmented:
            self._store(
                table, self.read(table, fragmented), self.writes(table), fragmented
            )
        return fragmented

    def _next_write(self, table: Table) -> int:
        write_number = self.marks[f"{table.name}_writes"] = self.writes(table) + 1
        return write_number

    def _store(
        self,
        table: Table,
        df: DataFrame,
        write_number: int,
        drop: Iterable[int | str] = (),
        sharing: Sequence[str] = (),
        defaults: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write ``df``, replacing the ``drop`` partitions. Those in ``sharing`` share a folder."""
        if sharing:
            is_shared = f"{table.partition} IN ({', '.join(sharing)})"
            table = replace(
                table,
                partition=f"IF({is_shared}, {_SHARED_PARTITION}, {table.partition})",
            )
        if defaults:
            nullified = {
                name: F.nullif(name, value) for name, value in defaults.items()
            }
            filled = {name: F.coalesce(name, value) for name, value in defaults.items()}
            df = table.laid_out(table.conform(df).withColumns(nullified)).withColumns(
                filled
            )
        written_folders = self._write(table, df, write_number)
        self.new_folders.extend(written_folders.values())
        table_folders = self.folders.setdefault(table.name, {})
        for partition in map(str, drop):
            table_folders.pop(partition)
            self.folders.get(_replaced(table).name, {}).pop(partition, None)
        for value, folder in written_folders.items():
            for partition in sharing if value == str(_SHARED_PARTITION) else [value]:
                table_folders.setdefault(partition, []).append(folder)
        return self._read(table, written_folders.values())

    def _write(self, table: Table, df: DataFrame, write_number: int) -> dict[str, str]:
        folder = self.root.new_name(table.name)
        if table.partition is None:
            table.conform(df).write.options(**_COMPRESSION_OPTIONS).parquet(
                self._location(folder)
            )
            return {_UNPARTITIONED: folder}
        if PARTITION_COLUMN not in df.columns:
            df = table.laid_out(table.conform(df))
        df = table.conform(df, PARTITION_COLUMN).withColumn(
            _WRITE_NUMBER_COLUMN, F.expr(f"{write_number}L")
        )
        df.write.options(**_COMPRESSION_OPTIONS).partitionBy(PARTITION_COLUMN).parquet(
            self._location(folder)
        )
        prefix = f"{PARTITION_COLUMN}="
        names = [name for name in self.root.names(folder) if name.startswith(prefix)]
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in sorted(names)}


class Warehouse:
    """The tables under one root location, which need not exist before the first commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self._own_folders: set[str] = set()
        self.location = self._root.location

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space that lasts until the application exits."""
        return cls(spark, Scratch(spark).location)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest. Version 0 is the empty warehouse."""
        version = self._latest_version() if version is None else version
        commit = (
            json.loads(self._root.read_text(_commit_path(version))) if version else {}
        )
        folders = commit.get("folders", {})
        marks = commit.get("marks", {})
        return Snapshot(self.spark, self._root, version, folders, marks)

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use one ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().read(table)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return it as stored."""
        with self.transaction() as tx:
            return tx.replace(table, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an exception."""
        base = self.snapshot()
        tx = Transaction(base)
        try:
            with small_tasks(self.spark):
                yield tx
            if (tx.folders, tx.marks) != (base.folders, base.marks):
                with _COMMIT_LOCK:
                    self._commit(base, tx)
        finally:
            self._own_folders.update(tx.new_folders)

    def free_own_folders(self, keep: int) -> None:
        """Delete folders written by this instance that the last ``keep`` commits don't reference.

        Older commits may become unreadable. Folders written by open transactions, other jobs and
        earlier runs are retained; use ``superseded_folders`` to list those that are obsolete.
        """
        unreferenced = set(self._own_folders)
        for snapshot in map(self.snapshot, self._last_versions(keep)):
            unreferenced.difference_update(*map(snapshot.folders_of, snapshot.folders))
        for folder in unreferenced:
            self._root.remove_own(folder)
            self._own_folders.discard(folder)

    def superseded_folders(self, keep: int) -> list[str]:
        """List the data folders referenced only by commits older than the last ``keep``.

        An operator can delete them once no reader uses those commits. External data registered
        with ``adopt`` isn't listed.
        """
        retained, last_used = self._last_versions(keep), {}
        for snapshot in map(self.snapshot, range(1, retained.stop)):
            for name in snapshot.folders:
                managed_folders = (
                    f for f in snapshot.folders_of(name) if f.startswith(f"{name}/")
                )
                last_used |= dict.fromkeys(managed_folders, snapshot.version)
        superseded = sorted(
            folder for folder, version in last_used.items() if version not in retained
        )
        return [
            f"{self.location}/{folder}"
            for folder in filter(self._root.exists, superseded)
        ]

    def _last_versions(self, keep: int) -> range:
        if keep < 1:
            raise ValueError("the latest commit must be kept")
        return range(self._latest_version() + 1)[-keep:]

    def _commit(self, base: Snapshot, tx: Transaction) -> None:
        latest = self.snapshot()
        commit = {
            "folders": _rebase_changes(base.folders, tx.folders, latest.folders),
            "marks": _rebase_changes(base.marks, tx.marks, latest.marks),
        }
        temp_path = f"_commits/draft-{uuid4().hex}"
        self._root.write_text(temp_path, json.dumps(commit))
        if not self._root.rename(temp_path, _commit_path(latest.version + 1)):
            raise CommitConflictError(
                f"{self.location} has moved on from version {latest.version}"
            )

    def _latest_version(self) -> int:
        # Versions are contiguous, so use exponential search instead of listing the growing log.
        version, step = 0, 1
        while step:
            if self._root.exists(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _replaced(table: Table) -> Table:
    """Return the tombstone table, which holds the rows that merges replaced in ``table``.

    Each tombstone hides rows with the same key and an equal or lower write number.
    """
    return replace(table, name=f"{table.name}_replaced")


def _rebase_changes(base: dict, pending: dict, latest: dict) -> dict:
    """Apply a transaction's changes to ``latest``, raising if they conflict with another commit."""
    changed = {
        name: value for name, value in pending.items() if value != base.get(name)
    }
    if conflicts := [name for name in changed if latest.get(name) != base.get(name)]:
        raise CommitConflictError(f"another job has changed {', '.join(conflicts)}")
    return latest | changed


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
