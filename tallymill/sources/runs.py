"""Read user export runs as parsed CSV records, regardless of their headers and column counts."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from enum import StrEnum
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.csv_text import parse_record, ends_inside_quotes, split_cells
from tallymill.functions.export_names import protected_name
from tallymill.operators.joins import join_with_auto_broadcast
from tallymill.runtime import filesystem
from tallymill.schemas import RAW_USERS
from tallymill.sources.csv_outline import FileLineCounts, CsvFile
from tallymill.sources.csv_records import CsvFiles
from tallymill.sources.splits import VALID, SplitReader

STANDARD_HEADER = ",".join(RAW_USERS)
# Name suffix of a run that continues the previous run. Its first header only labels the file.
CONTINUATION_SUFFIX = "-continued"

_FAILED_READ_PATTERN = re.compile(r"\[FAILED_READ_FILE[\w.]*\] .*? file (\S+?)\.\s")
_SPLIT_SCHEMA = """
    split int, split_start bigint, rule string, header string, places array<int>,
    position_shift bigint, id_shift bigint, opens_run boolean,
    run_no int, file_name string, run string
"""


class HeaderMode(StrEnum):
    """Which records of a file are headers. This cannot be inferred, so the caller specifies it."""

    FIRST = "first"
    """Only the first record."""
    REPEATED = "repeated"
    """The first record and every later record with identical text."""
    ID_ROWS = "id-rows"
    """Every record whose first cell is ``id``, as in the exports that this library writes."""
    NONE = "none"
    """The file has no headers."""


# One mode for all exports, or a mode per plaintext export name that also covers its encrypted copy.
HeaderRules = HeaderMode | Mapping[str, HeaderMode] | None


class Run(NamedTuple):
    """One append to an export, or a single file to which another tool appends."""

    export: str
    name: str
    path: str


class RunFiles:
    """The CSV files of a set of runs, with an error message in ``faults`` per unreadable run.

    The header mode defaults to ``HeaderMode.ID_ROWS``. If ``growing`` is set, files may still be
    receiving writes and are read up to their last complete record. Files with precomputed line
    counts in ``counted`` skip the initial metadata scan and are read only for their records.
    """

    def __init__(
        self,
        spark: SparkSession,
        runs: Sequence[Run],
        headers: HeaderRules = None,
        growing: bool = False,
        counted: Sequence[FileLineCounts] = (),
    ):
        self.runs = list(runs)
        self.rules = _resolve_header_rules(runs, headers)
        self._csv = CsvFiles(
            spark, [run.path for run in runs], growing, counted=counted
        )
        self.files: dict[Run, list[CsvFile]] = {run: [] for run in runs}
        resolve_run = make_run_resolver(runs)
        for file in self._csv.files:
            self.files[resolve_run(file.path)].append(file)
        self.faults = {
            run: f.fault for run, files in self.files.items() for f in files if f.fault
        }

    @classmethod
    def tolerant(
        cls,
        spark: SparkSession,
        runs: Sequence[Run],
        headers: HeaderRules,
        growing: bool,
    ) -> "RunFiles":
        """Open the runs, also recording storage and decompression errors in ``faults``.

        Errors that Spark does not attribute to a specific file are re-raised.
        """
        read_errors: dict[Run, str] = {}
        while True:
            try:
                run_files = cls(
                    spark,
                    [run for run in runs if run not in read_errors],
                    headers,
                    growing,
                )
            except (Py4JJavaError, PySparkException) as error:
                if not (match := _FAILED_READ_PATTERN.search(str(error))):
                    raise
                *_, cause = match[0], *re.findall("Caused by: (.*)", str(error))
                read_errors[make_run_resolver(runs)(match[1])] = (
                    f"it cannot be read ({cause})"
                )
            else:
                run_files.faults |= read_errors
                return run_files

    def readable(self) -> "RunFiles":
        """Return ``self``, or raise ``ValueError`` if any run is unreadable."""
        for run, reason in self.faults.items():
            raise ValueError(f"cannot read {run.path}: {reason}")
        return self

    def header(self, run: Run, file: CsvFile) -> str | None:
        """Return the file's first record if it is a header under the run's header mode."""
        mode = self.rules.get(run, HeaderMode.ID_ROWS)
        if mode is HeaderMode.NONE or (
            mode is HeaderMode.ID_ROWS and parse_record(file.first)[:1] != ["id"]
        ):
            return None
        return file.first

    def length(self, run: Run) -> int:
        """Return the run's record count, excluding each file's leading header."""
        return sum(
            file.records - bool(self.header(run, file)) for file in self.files[run]
        )

    def records(self, runs: Iterable[Run] | None = None) -> DataFrame:
        """Return records as ``cells`` with an ``is_header`` flag, by default for all readable runs.

        ``run_no`` is the index in ``self.runs``. ``position`` numbers a run's records from 1 and is
        null for each file's leading ``header``. ``record_id`` numbers records across runs and also
        counts the header that starts a run. ``split_start`` is the first ``record_no`` in a
        ``split`` that has a position.
        """
        selected_runs = (
            set(self.runs) - self.faults.keys() if runs is None else set(runs)
        )
        files = [
            file
            for run in self.runs
            if run in selected_runs
            for file in self.files[run]
        ]
        is_leading_header = F.expr("record_no = 1 AND header IS NOT NULL")
        is_later_header = F.expr(
            f"""CASE rule WHEN '{HeaderMode.ID_ROWS}' THEN cells[0] = 'id'
                WHEN '{HeaderMode.REPEATED}' THEN record = header ELSE false END"""
        )
        index_columns = {
            "position": F.when(
                ~is_leading_header, F.expr("record_no + position_shift")
            ),
            "record_id": F.when(
                ~is_leading_header | F.col("opens_run"), F.expr("record_no + id_shift")
            ),
        }
        return (
            join_with_auto_broadcast(
                self._csv.records(files),
                self._splits(selected_runs),
                _SPLIT_SCHEMA,
                "split",
            )
            # The generator blocks predicate pushdown, so each record is parsed only once.
            .withColumn(
                "cells", F.explode(F.array(split_cells(F.col("record"))))
            ).withColumns(
                {"is_header": is_leading_header | is_later_header, **index_columns}
            )
        )

    def _splits(self, selected_runs: set[Run]) -> list[tuple]:
        rows, id_offset = [], 0
        for run_no, run in enumerate(self.runs):
            position = 0
            mode = self.rules.get(run, HeaderMode.ID_ROWS)
            for file_index, file in enumerate(
                self.files[run] if run in selected_runs else []
            ):
                header = self.header(run, file)
                opens_run = bool(header) and not file_index and not is_continuation(run)
                position = position - bool(header)
                id_offset = id_offset - bool(header) + opens_run
                metadata = (
                    mode,
                    header,
                    _get_column_positions(header),
                    position,
                    id_offset,
                    opens_run,
                    run_no,
                    *run[:2],
                )
                for split in file.splits:
                    rows.append(
                        (
                            split.number,
                            max(split.records_before, bool(header)) + 1,
                            *metadata,
                        )
                    )
                position = position + file.records
                id_offset = id_offset + file.records
        return rows


def read_single_line_records(spark: SparkSession, run: Run) -> DataFrame:
    """Read a run like ``RunFiles.records``, but without record numbering or a metadata scan.

    Each file must start with ``STANDARD_HEADER`` and contain one UTF-8 record per line. This is
    validated during the read, and an invalid file fails the job.
    """
    line = F.col("line")
    is_first_line = F.expr("start = 0 AND row = 0")
    record = F.substring_index(line, "\r", 1)
    error_reason = (
        F.when(F.col("encoding") != VALID, "it is not UTF-8 text")
        .when(
            is_first_line & (record != STANDARD_HEADER),
            "it does not start with the standard header",
        )
        .when(ends_inside_quotes(line), "a line ends inside a quoted cell")
    )
    read_error = F.raise_error(
        F.format_string("cannot read %s: %s", "path", error_reason)
    )
    cells = F.when(error_reason.isNull(), split_cells(record)).otherwise(read_error)
    lines = (
        SplitReader(spark, [run.path])
        .lines()
        .filter(is_first_line | ~line.isin("", "\r"))
    )
    return lines.select(
        F.lit(run.export).alias("file_name"),
        F.lit(run.name).alias("run"),
        F.lit(_get_column_positions(STANDARD_HEADER)).alias("places"),
        # The generator blocks predicate pushdown, so each record is parsed only once.
        F.explode(F.array(cells)).alias("cells"),
    ).withColumn("is_header", F.expr("cells[0] = 'id'"))


def make_run_resolver(runs: Iterable[Run]) -> Callable[[str], Run]:
    """Return a function that maps a file URI, as reported by Spark, to the file's run."""
    runs_by_path = {_split_path(run.path): run for run in runs}

    def resolve_run(uri: str) -> Run:
        parts = _split_path(unquote(uri))
        (run,) = (
            runs_by_path[parts[:n]]
            for n in range(len(parts) + 1)
            if parts[:n] in runs_by_path
        )
        return run

    return resolve_run


def is_continuation(run: Run) -> bool:
    """Return whether the run continues the previous run."""
    return run.name.endswith(CONTINUATION_SUFFIX)


def get_user_columns() -> list[Column]:
    """Return the seven user columns for ``RunFiles.records``; empty or missing cells are null."""
    return [
        F.expr(f"nullif(get(cells, places[{index}]), '')").alias(name)
        for index, name in enumerate(RAW_USERS)
    ]


def ensure_header(
    spark: SparkSession, folder: str, header: str | None = STANDARD_HEADER
) -> str:
    """Write a header-only file if the run produced no output, and return the run's folder."""
    if not filesystem.exists(spark, folder):
        path = filesystem.join(folder, "part-00000.csv")
        filesystem.write_small_file(spark, path, f"{header}\n" if header else "")
    return folder


def _resolve_header_rules(
    runs: Sequence[Run], headers: HeaderRules
) -> dict[Run, HeaderMode]:
    if isinstance(headers, str):
        return dict.fromkeys(runs, HeaderMode(headers))
    modes_by_export = {
        protected_name(name): mode for name, mode in (headers or {}).items()
    }
    modes_by_export.update(headers or {})
    return {
        run: HeaderMode(modes_by_export[run.export])
        for run in runs
        if run.export in modes_by_export
    }


def _get_column_positions(header: str | None) -> list[int | None]:
    """Return each user column's index, using the default if names are blank or all unknown."""
    names = [name.strip().lower() for name in parse_record(header)]
    if RAW_USERS.keys().isdisjoint(names):
        names = list(RAW_USERS)
    fallbacks = {
        column: index
        for index, column in enumerate(RAW_USERS)
        if names[index:][:1] == [""]
    }
    return [
        names.index(name) if name in names else fallbacks.get(name)
        for name in RAW_USERS
    ]


def _split_path(path: str) -> tuple[str, ...]:
    return tuple(part for part in path.split("/") if part)
