"""Parquet tables with atomic, idempotent loads.

Each load is written to a new folder under ``data/``. A numbered commit file under ``commits/`` then
lists the table's data folders and committed loads. Readers use the latest commit, so they never
see a partial load. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.operators.totals import Reducer
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import materialize
from tallymill.schemas import Schema, conform_to_schema, to_ddl, create_empty_df

UNDATED_PARTITION = "undated"
_PARTITION_COLUMN = "period"


class LoadId(NamedTuple):
    """A load's idempotency key. A committed sequence number covers all lower ones of that name."""

    name: str
    sequence: int = 0


class StagedWrite(NamedTuple):
    """Data that has been written, by partition, but not yet committed."""

    folders: dict[str, str]
    replaced_periods: Collection[str]
    loads: Collection[LoadId]


@dataclass
class _Commit:
    number: int = 0
    schema: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    reducer: dict[str, list[str]] | None = None


class StoredTable:
    """A Parquet table that supports appends and upserts.

    ``period`` is the partition expression. It maps a row to a date, such as the first day of its
    month, and a merge rewrites only the affected partitions. With a ``reducer``, the table is
    merge-on-read: appends rewrite nothing, and rows with the same key are combined at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        period: Column | None = None,
        reducer: Reducer | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = dict(schema)
        self._period = period
        self._reducer = reducer

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table for reading and compaction."""
        commit = _find_latest_commit(spark, path)
        if not commit.number:
            raise FileNotFoundError(f"there is no stored table at {path}")
        return cls(
            spark,
            path,
            commit.schema,
            reducer=commit.reducer and Reducer(**commit.reducer),
        )

    def load_names(self) -> set[str]:
        """Return the names of all committed loads."""
        return set(self._head().loads)

    def holds(self, load_id: LoadId) -> bool:
        """Return whether the load has been committed."""
        return self._is_replay([load_id])

    def periods(self) -> list[str]:
        """Return the stored partitions as ascending ISO dates, with ``UNDATED_PARTITION`` last."""
        return sorted(self._head().folders)

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions of ``df``. They are dates, so collecting them is safe."""
        return sorted(
            row[0] for row in df.select(self._period_name()).distinct().collect()
        )

    def in_periods(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return F.array_contains(
            nested_literal(sorted(partitions), "array<string>"), self._period_name()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally only from the given partitions."""
        return self._reduced(self.read_unreduced(partitions))

    def read_unreduced(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but skip the reducer and its shuffle. A key may have one row per load."""
        folders = [
            filesystem.escape_glob(filesystem.join(self.path, folder))
            for partition, partition_folders in self._head().folders.items()
            if partitions is None or partition in partitions
            for folder in partition_folders
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*folders)

    def append(self, df: DataFrame, *load_ids: LoadId) -> None:
        """Append rows, unless these loads are already committed."""
        self.replace(df, (), *load_ids)

    def set_aside(self, df: DataFrame, *load_ids: LoadId) -> None:
        """Append a heavily filtered DataFrame, rebalancing it to avoid a small file per task."""
        self.append(conform_to_schema(df, self.schema).hint("rebalance"), *load_ids)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *load_ids: LoadId,
    ) -> None:
        """Upsert rows, unless these loads are already committed.

        ``combine`` receives the union of the changes and the existing rows in the affected
        partitions, and reduces it to one row per key. All rows of a key must be in one partition.
        """
        if self._is_replay(load_ids):
            return
        changes = conform_to_schema(changes, self.schema)
        partitions = [UNDATED_PARTITION]
        if self._period is not None:
            changes = materialize(changes)
            partitions = self.periods_of(changes)
        self.replace(
            combine(self.read(partitions).unionByName(changes)), partitions, *load_ids
        )

    def replace(
        self, df: DataFrame, partitions: Collection[str], *load_ids: LoadId
    ) -> None:
        """Replace the given partitions with ``df``, unless these loads are already committed."""
        if not self._is_replay(load_ids):
            self.commit(self.draft(df, partitions, *load_ids))

    def compact(self) -> None:
        """Rewrite each partition that spans several folders into one, preserving its contents."""
        fragmented = [
            partition
            for partition, folders in self._head().folders.items()
            if len(folders) > 1
        ]
        folders = {partition: _new_data_path() for partition in fragmented}
        for partition, folder in folders.items():
            df = self.read([partition])
            balanced_df = df if self._reducer else df.hint("rebalance")
            balanced_df.write.parquet(filesystem.join(self.path, folder))
        if folders:
            self.commit(StagedWrite(folders, fragmented, ()))

    def draft(
        self, df: DataFrame, replaced_partitions: Collection[str], *load_ids: LoadId
    ) -> StagedWrite:
        """Stage a write that becomes visible to readers only after ``commit``."""
        folders = self._write(self._reduced(conform_to_schema(df, self.schema)))
        return StagedWrite(folders, replaced_partitions, load_ids)

    def commit(self, staged: StagedWrite) -> None:
        """Commit a staged write atomically with a single rename."""
        head = self._head()
        replaced = staged.replaced_periods
        folders = {
            partition: paths
            for partition, paths in head.folders.items()
            if partition not in replaced
        }
        for partition, folder in staged.folders.items():
            folders[partition] = [*folders.get(partition, []), folder]
        loads = head.loads | dict(staged.loads)
        reducer = self._reducer and asdict(self._reducer)
        commit = _Commit(head.number + 1, self.schema, folders, loads, reducer)
        temp_path = filesystem.join(self.path, "commits", f"_{uuid.uuid4().hex}")
        filesystem.write_small_file(self.spark, temp_path, json.dumps(asdict(commit)))
        filesystem.publish(
            self.spark, temp_path, _commit_path(self.path, commit.number)
        )

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted data folders, safe to delete while the table is idle."""
        used = {
            folder for folders in self._head().folders.values() for folder in folders
        }
        unused = []
        for load_dir in filesystem.list_folder(
            self.spark, filesystem.join(self.path, "data")
        ):
            relative_path = f"data/{load_dir.name}"
            if any(folder.startswith(f"{relative_path}/") for folder in used):
                partition_dirs = filesystem.list_folder(self.spark, load_dir.path)
                unused += [
                    entry.path
                    for entry in partition_dirs
                    if f"{relative_path}/{entry.name}" not in used
                ]
            elif relative_path not in used:
                unused.append(load_dir.path)
        return unused

    def _reduced(self, df: DataFrame) -> DataFrame:
        return self._reducer(df) if self._reducer else df

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new folder and return each partition's path, relative to the table."""
        relative_path = _new_data_path()
        folder = filesystem.join(self.path, relative_path)
        if self._period is None:
            df.write.parquet(folder)
            return {UNDATED_PARTITION: relative_path}
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._period_name()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.parquet(folder, partitionBy=_PARTITION_COLUMN)
        names = [entry.name for entry in filesystem.list_folder(self.spark, folder)]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{relative_path}/{name}"
            for name in names
        }

    def _period_name(self) -> Column:
        return F.coalesce(F.lit(self._period).cast("string"), F.lit(UNDATED_PARTITION))

    def _is_replay(self, load_ids: Collection[LoadId]) -> bool:
        sequences = self._head().loads
        is_committed = [
            sequences.get(load_id.name, -1) >= load_id.sequence for load_id in load_ids
        ]
        if any(is_committed) and not all(is_committed):
            raise ValueError(
                f"{self.path} holds only some of the loads {list(load_ids)}"
            )
        return any(is_committed)

    def _head(self) -> _Commit:
        commit = _find_latest_commit(self.spark, self.path)
        if commit.number and commit.schema != self.schema:
            raise ValueError(
                f"{self.path} has the schema {commit.schema}, not {self.schema}"
            )
        return commit


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _commit_path(table_path: str, version: int) -> str:
    return filesystem.join(table_path, "commits", f"{version:010d}.json")


def _find_latest_commit(spark: SparkSession, table_path: str) -> _Commit:
    """Find the latest commit by binary search. Numbers are contiguous, so no listing is needed."""

    def is_missing(version: int) -> bool:
        return not filesystem.exists(spark, _commit_path(table_path, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    if not latest_version:
        return _Commit()
    return _Commit(
        **json.loads(
            filesystem.read_small_file(spark, _commit_path(table_path, latest_version))
        )
    )
