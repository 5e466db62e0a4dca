"""Read CSV files of any layout as numbered records, using one task per input split.

Record boundaries match Python's ``csv`` module regardless of split boundaries: a record ends at an
LF, CRLF or CR outside quotes, and blank lines are skipped. The first pass indexes the files. In the
second, files with one record per line need only a projection. For other files, each split's leading
continuation lines move to the split where their record started, and lines are merged into records.

Merging lines requires a shuffle. If the caller provides the expected field count, single-line
records bypass it in every split where the index has verified the record-start heuristic.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.csv_text import parse_record, ends_inside_quotes
from tallymill.operators.joins import join_with_auto_broadcast
from tallymill.schemas import create_empty_df
from tallymill.sources.csv_outline import (
    FileLineCounts,
    CsvFile,
    index_files,
    index_counted_files,
    is_likely_non_record_start,
)
from tallymill.sources.splits import SplitReader, with_running_count

_RECORDS = {
    "split": "int",
    "record_no": "bigint",
    "line_no": "bigint",
    "record": "string",
}
_SPLIT_COLUMNS = """
    place int, path string, records bigint, split int, start bigint,
    records_before bigint, feeds_before bigint, head bigint, owner int, foreseen boolean
"""


class CsvFiles:
    """Indexes and reads the CSV files at or under the given paths. ``files`` omits empty files.

    Set ``growing`` if files may still be appended to; they are read up to their last complete
    record. ``width`` is the expected number of fields per record and only affects the query plan.
    If ``counted`` has line counts from an earlier pass for every file, the indexing scan is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        growing: bool = False,
        width: int | None = None,
        counted: Sequence[FileLineCounts] = (),
    ):
        split_bytes = counted[0].split_bytes if counted else None
        self._reader = SplitReader(spark, paths, split_bytes)
        self._width = width
        if (
            counted
            and not growing
            and (line_counts := _get_valid_line_counts(self._reader, counted))
        ):
            self.files = index_counted_files(line_counts)
        else:
            self.files = (
                index_files(self._reader.lines(), growing, width) if paths else []
            )
        if unresolved_files := [
            f for f in self.files if f.records and f.first is None and not f.fault
        ]:
            first_records_df = self.with_paths(
                self.records(unresolved_files).filter("record_no = 1")
            )
            first_record_by_path = dict(
                first_records_df.select("path", "record").collect()
            )
            self.files = [
                f._replace(first=first_record_by_path.get(f.path, f.first))
                for f in self.files
            ]

    def readable(self) -> "CsvFiles":
        """Return ``self``, or raise ``ValueError`` if any file has a ``fault``."""
        for file in self.files:
            if file.fault:
                raise ValueError(f"cannot read {unquote(file.path)}: {file.fault}")
        return self

    def common_header(self) -> list[str]:
        """Return the header shared by all files, or raise ``ValueError`` if their headers differ."""
        path_by_header = {
            tuple(parse_record(file.first)): file.path
            for file in self.files
            if file.records
        }
        if len(path_by_header) > 1:
            raise ValueError(
                f"the headers of these files differ: {sorted(path_by_header.values())}"
            )
        return list(next(iter(path_by_header), ()))

    def records(self, files: Sequence[CsvFile] | None = None) -> DataFrame:
        """Return the raw records of the given files (default: all), unordered and with headers.

        ``record_no`` and ``line_no`` are 1-based within each file; only an LF starts a new line.
        ``split`` is the number of the split where the record starts. Unless ``width`` was given,
        the files are scanned once and all records of a split end up in the same partition.
        """
        files = self.files if files is None else files
        dfs = [create_empty_df(self._reader.spark, _RECORDS)]
        if simple_files := [file for file in files if file.simple]:
            dfs.append(_extract_single_line_records(self._lines(simple_files)))
        if complex_files := [file for file in files if not file.simple]:
            lines_df = self._lines(complex_files, self._width)
            splits = [split for file in complex_files for split in file.splits]
            if self._width and any(split.foreseen for split in splits):
                is_complete_record = F.expr(
                    "foreseen AND NOT filler"
                ) & ~ends_inside_quotes(F.col("line"))
                dfs.append(
                    _extract_single_line_records(lines_df.filter(is_complete_record))
                )
                lines_df = lines_df.filter(~is_complete_record)
            dfs.append(_join_lines(lines_df, self._reader.tasks_for(len(splits))))
        return reduce(DataFrame.union, dfs)

    def with_paths(self, records_df: DataFrame) -> DataFrame:
        """Add a ``path`` column with each record's source file."""
        split_paths = [
            (split.number, file.path) for file in self.files for split in file.splits
        ]
        return join_with_auto_broadcast(
            records_df, split_paths, "split int, path string", "split"
        )

    def _lines(self, files: Sequence[CsvFile], width: int | None = None) -> DataFrame:
        """Return each line joined with its split's index metadata.

        ``fillers`` is a running count of the lines predicted not to start a record. ``place``
        numbers the splits of these files consecutively so that they can be partitioned evenly.
        """
        paths = (
            None
            if len(files) == len(self.files)
            else [unquote(file.path) for file in files]
        )
        splits = [
            (file.path, file.records, *split) for file in files for split in file.splits
        ]
        split_rows = [(i, *split) for i, split in enumerate(splits)]
        lines_df = self._reader.lines(paths)
        if width:
            flagged_df = lines_df.withColumn(
                "filler", is_likely_non_record_start(width)
            )
            lines_df = with_running_count(flagged_df, "filler", "fillers")
        else:
            lines_df = lines_df.withColumn("fillers", F.lit(0))
        lines_df = join_with_auto_broadcast(
            lines_df, split_rows, _SPLIT_COLUMNS, ["path", "start"]
        )
        return lines_df.withColumn("line_no", F.expr("feeds_before + feeds + 1"))


def _get_valid_line_counts(
    reader: SplitReader, counted: Sequence[FileLineCounts]
) -> list[FileLineCounts]:
    """Return line counts for all the reader's files, or an empty list if files or splits changed."""
    # Spark formats the same URI as both file:/a and file:///a.
    counts_by_uri = {
        urlsplit(f.path): f for f in counted if f.split_bytes == reader.split_bytes
    }
    line_counts = [counts_by_uri.get(urlsplit(uri)) for uri in reader.uris()]
    return (
        line_counts
        if all(line_counts)
        and sum(file.size for file in line_counts) == reader.total_bytes
        else []
    )


def _extract_single_line_records(lines: DataFrame) -> DataFrame:
    numbered_df = lines.withColumn("no", F.expr("records_before + row + 1 - fillers"))
    record = F.substring_index("line", "\r", 1)
    return numbered_df.filter("no <= records").select("split", "no", "line_no", record)


def _join_lines(lines: DataFrame, tasks: int) -> DataFrame:
    """Merge lines into records by running the quote state machine over each split.

    Every split starts outside quotes once its leading continuation lines have moved to their owner.
    A line either preserves, toggles or overwrites the state, so the state before a line is the last
    overwritten value, toggled once for each toggling line since then.
    """
    is_reassigned = F.expr("row < head")
    line = F.col("line")
    is_continuation = F.col("continues")
    opens_quote, stays_in_quotes = (
        ends_inside_quotes(line, in_quotes).cast("int") for in_quotes in (False, True)
    )
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    split_window = Window.partitionBy("place").orderBy("line_no", "row")
    preceding_window = split_window.rowsBetween(frame_start, -1)
    running_window = split_window.rowsBetween(frame_start, 0)
    record_window = split_window.partitionBy("place", "record_no").rowsBetween(
        frame_start, frame_end
    )
    last_overwrite = F.last(
        F.expr("if(opens = stays, opens + flips, NULL)"), ignorenulls=True
    )
    known_offset = F.when(is_reassigned, 0).when(
        F.col("foreseen"), F.expr("row + 1 - fillers")
    )
    record_offset = known_offset.otherwise(
        F.count_if(~is_continuation).over(running_window)
    )
    line_text = F.expr(
        r"if(if(continues, stays, opens) = 1, line, substring_index(line, '\r', 1))"
    )
    continuation_text = F.when(
        is_continuation, F.concat(F.expr(r"if(after_feed, '\n', '')"), line_text)
    )
    record = F.concat(
        line_text,
        F.array_join(F.collect_list(continuation_text).over(record_window), ""),
    )
    target_split = F.when(is_reassigned, F.col("owner")).otherwise(F.col("split"))
    return (
        # Avoid skew: an unclosed quote must not pull the rest of its file into one partition.
        lines.filter("records_before <= records")
        .withColumns(
            {"split": target_split, "place": F.expr("place - split") + target_split}
        )
        .repartitionById(tasks, "place")
        .withColumns({"opens": opens_quote, "stays": stays_in_quotes})
        .withColumn("flips", F.count_if(F.expr("opens > stays")).over(preceding_window))
        .withColumn(
            "continues",
            (F.zeroifnull(last_overwrite.over(preceding_window)) + F.col("flips")) % 2
            == 1,
        )
        .filter(is_continuation | ~line.isin("", "\r"))
        .withColumn("record_no", F.col("records_before") + record_offset)
        .filter("record_no <= records")
        .withColumn("record", record)
        .filter(~is_continuation)
        .select(*_RECORDS)
    )
