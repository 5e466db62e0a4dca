"""Archive of dated CSV user exports.

    <root>/2024-07-30-dev.csv/run-<id>/part-*.csv         a plain export
    <root>/2024-07-31-dev_safe.csv/run-<id>/part-*.csv    a protected export

An export is a folder of runs. Each run is written in parallel to a staging folder and committed
with a single rename, so appends are atomic and never modify earlier runs. An export that another
tool wrote as a single CSV file counts as one run; additional runs go to a sibling folder.
"""

import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.export_names import CSV_SUFFIX, build_export_name
from tallymill.operators.joins import join_with_auto_broadcast
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import Workspace, get_checkpoint_dir
from tallymill.schemas import RAW_USERS, create_local_df
from tallymill.sources.csv_files import write_csv, write_partitioned_csv
from tallymill.sources.runs import (
    CONTINUATION_SUFFIX,
    HeaderRules,
    Run,
    RunFiles,
    ensure_header,
    read_single_line_records,
    get_user_columns,
)

# Suffix of the sibling folder that stores additional runs of a single-file export.
_EXTRA_RUNS_SUFFIX = ".runs"
# Percent-encoded in folder names: prefixes that Spark treats as hidden, characters that Hadoop
# does not support in paths, and a suffix that would collide with _EXTRA_RUNS_SUFFIX.
_UNSAFE_IN_FOLDER_NAME = re.compile(r"\A[._]|[%:/\\\x00-\x1f]|\.(?=runs\Z)")
# Also encoded in single-file export names: anything resembling a part file or a compressed file.
_UNSAFE_IN_FILE_NAME = re.compile(r"\Ap(?=art-)|\.(?!csv\Z)")


class EmptyRunError(ValueError):
    """Raised when there are no rows to append."""


class Archive:
    """A folder of exports. ``suffix`` is the name suffix of exports created by ``append``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = CSV_SUFFIX):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.suffix = suffix

    def export_names(self) -> list[str]:
        """Return all export names (about two per day). Raise if the archive does not exist."""
        return sorted({_folder_to_export_name(entry.name) for entry in self._entries()})

    def manifest(self) -> DataFrame:
        """Return ``export_names`` as a DataFrame with a single ``file_name`` column."""
        return create_local_df(
            self.spark, [[name] for name in self.export_names()], "file_name string"
        )

    def runs(self, exports: Iterable[str] | None = None) -> list[Run]:
        """List the runs of the given exports (default: all), sorted by export, then write order."""
        export_filter = None if exports is None else set(exports)
        runs = []
        for entry in self._entries():
            export = _folder_to_export_name(entry.name)
            if export_filter is not None and export not in export_filter:
                continue
            run_entries = (
                filesystem.list_folder(self.spark, entry.path)
                if entry.is_folder
                else [entry]
            )
            runs += [
                Run(export, run_entry.name, run_entry.path) for run_entry in run_entries
            ]
        return sorted(runs, key=lambda run: run.export)

    def empty_folders(self, exports: Collection[str]) -> list[str]:
        """Return the paths of the given exports' empty folders."""
        folders = [
            e.path
            for e in self._entries()
            if e.is_folder and _folder_to_export_name(e.name) in exports
        ]
        return [
            folder
            for folder in folders
            if filesystem.is_empty_folder(self.spark, folder)
        ]

    def read(
        self,
        runs: Sequence[Run] | None = None,
        headers: HeaderRules = None,
        single_line: bool = False,
    ) -> DataFrame:
        """Read the data records of the given runs (default: all).

        The result has ``file_name``, ``run`` and the user columns. Columns are resolved by name
        from each file's header; empty and missing values are null. Unless ``headers`` specifies
        otherwise, any record whose first field is ``id`` is treated as a header.

        Set ``single_line`` for runs written by ``append`` with no line breaks in any field, such
        as encrypted runs. Unless ``headers`` is given, this skips the indexing pass, and the job
        fails if a file turns out to require it.
        """
        runs = self.runs() if runs is None else runs
        if single_line and runs and headers is None:
            records_df = reduce(
                DataFrame.union, (read_single_line_records(self.spark, r) for r in runs)
            )
        else:
            records_df = RunFiles(self.spark, runs, headers).readable().records()
        return records_df.filter("NOT is_header").select(
            "file_name", "run", *get_user_columns()
        )

    def records(self, headers: HeaderRules = None) -> DataFrame:
        """Return all records with a ``record_id`` that increases in write order.

        Each run's leading header is included, but its duplicates in the run's later part files
        are not. ``run`` identifies where a record is stored, and ``other_cells`` counts the fields
        that do not map to a user column.
        """
        records_df = RunFiles(self.spark, self.runs(), headers).readable().records()
        mapped_count = F.size(
            F.filter("places", lambda position: position < F.size("cells"))
        )
        unmapped_count = (F.size("cells") - mapped_count).alias("other_cells")
        numbered_df = records_df.filter("record_id IS NOT NULL")
        result_df = numbered_df.select(
            "record_id", "file_name", *get_user_columns(), "run", unmapped_count
        )
        return result_df.orderBy("record_id")

    def append(self, users_df: DataFrame, day: date, protected: bool) -> Run:
        """Append a run to the day's plain or protected export. Raise if there are no rows."""
        observation = Observation()
        with self.staging() as staging:
            observed_df = users_df.select(*RAW_USERS).observe(
                observation, F.count("*").alias("rows")
            )
            folder = write_csv(observed_df, staging.path("run"))
            if not observation.get["rows"]:
                raise EmptyRunError("a run needs at least one row")
            return self.add_run(
                folder, build_export_name(day, protected, self.suffix), _new_run_name()
            )

    def restore(self, records_df: DataFrame) -> None:
        """Write records back to the archive so that they round-trip through ``records``.

        Each ``file_name`` gets the runs named in the ``run`` column, or one new run if that column
        is absent.
        """
        if "run" not in records_df.columns:
            records_df = records_df.withColumn("run", F.lit(_new_run_name()))
        is_header = F.array(*RAW_USERS) == F.lit(list(RAW_USERS))
        first_header_id = F.min(F.when(is_header, F.col("record_id")))
        # The writer adds a header to every file, which replaces the run's leading header record.
        has_leading_header = (first_header_id == F.min("record_id")) & ~F.col(
            "run"
        ).endswith(CONTINUATION_SUFFIX)
        leading_header_id = F.when(has_leading_header, first_header_id)
        runs = records_df.groupBy("file_name", "run").agg(leading_header_id).collect()
        run_schema = "run_no int, file_name string, run string, opening bigint"
        run_rows = [(run_no, *run) for run_no, run in enumerate(runs)]
        joined_df = join_with_auto_broadcast(
            records_df, run_rows, run_schema, ["file_name", "run"]
        )
        sorted_df = joined_df.filter("NOT record_id <=> opening").orderBy(
            "run_no", "record_id"
        )

        filesystem.make_folder(self.spark, self.root)
        with self.staging() as staging:
            output_df = sorted_df.select("run_no", *RAW_USERS)
            write_partitioned_csv(output_df, "run_no", staging.path("runs"))
            for run_no, (export, run_name, header_id) in enumerate(runs):
                folder = ensure_header(
                    self.spark, staging.path("runs", f"run_no={run_no}")
                )
                if header_id is None:
                    run_name = (
                        run_name.removesuffix(CONTINUATION_SUFFIX) + CONTINUATION_SUFFIX
                    )
                self.add_run(folder, export, run_name)

    def add_run(self, staged_path: str, export: str, run_name: str) -> Run:
        """Move a fully written folder of CSV files from ``staging`` into an export."""
        folder = filesystem.join(self.root, _export_to_folder_name(export))
        if filesystem.is_file(self.spark, folder):
            folder += _EXTRA_RUNS_SUFFIX
        run = Run(export, run_name, filesystem.join(folder, run_name))
        filesystem.publish(self.spark, staged_path, run.path)
        return run

    def extend_file(self, export: str, staged_path: str) -> None:
        """Append a staged file's bytes to a single-file export, the layout used by legacy tools."""
        file_name = _UNSAFE_IN_FILE_NAME.sub(
            _percent_encode, _export_to_folder_name(export)
        )
        path = filesystem.join(self.root, file_name)
        if filesystem.exists(self.spark, path):
            filesystem.concatenate_files(self.spark, [path, staged_path], path)
        else:
            filesystem.publish(self.spark, staged_path, path)

    def staging(self) -> Workspace:
        """Return a workspace outside the archive but on its filesystem, so that renames work."""
        parent_dir = get_checkpoint_dir(self.spark)
        if not filesystem.is_same_filesystem(self.spark, parent_dir, self.root):
            parent_dir = f"{self.root}.staging"
        return Workspace(self.spark, "export", parent_dir)

    def _entries(self) -> list[filesystem.DirectoryEntry]:
        if not filesystem.exists(self.spark, self.root):
            raise FileNotFoundError(f"the archive does not exist: {self.root}")
        return filesystem.list_folder(self.spark, self.root)


def _new_run_name() -> str:
    """Generate a unique run name that sorts chronologically."""
    return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def _export_to_folder_name(export: str) -> str:
    return _UNSAFE_IN_FOLDER_NAME.sub(_percent_encode, export)


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def _folder_to_export_name(folder_name: str) -> str:
    return unquote(folder_name.removesuffix(_EXTRA_RUNS_SUFFIX))
