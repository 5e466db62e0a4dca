"""Index the record boundaries of CSV files, processing all splits in parallel.

A task cannot know whether its split starts inside a quoted field. It therefore runs a two-state
machine (outside or inside quotes) from both initial states and reports the final state and the
number of records started for each. These transitions are composed from lines to stretches (chunks
of lines), from stretches to splits, and from splits to the file, which starts outside quotes. No
text is shuffled, and only one small row per task is collected.

When the number of fields per record is known, a heuristic can usually tell from a single line
whether it starts a record. The state machine verifies this prediction for every line, so a later
pass can rely on it in the splits where it holds.
"""

from collections.abc import Iterable, Sequence
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymill.functions.csv_text import ends_inside_quotes, looks_like_record_start
from tallymill.sources.splits import CUT, GARBLED

# Number of lines whose transitions are aggregated into one row. Does not affect results.
STRETCH_LINES = 1 << 16

# A mark packs a line's row number with these bit flags. Lines that only propagate state have none.
_OPENS = 1
_STAYS_INSIDE = 2
_BLANK = 4
_SEEMS_FILLER = 8
_MARK_BITS = 4
_MARK = f"shiftleft(row, {_MARK_BITS}) + kind"
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED = (".bz2", ".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")
_IN_CELL = "it ends inside a quoted cell"
_IN_RECORD = "it ends inside a record"

_IS_FIRST_RECORD = f"start = 0 AND row = 0 AND kind & {_OPENS | _BLANK} = 0"
# Each metric is aggregated per stretch, then rolled up per split with the same function.
_TOTALS = {
    "bytes": ("sum", "octet_length(line) + int(after_feed)"),
    "feeds": ("max", "feeds + 1"),
    "start_row": ("min", "row"),
    "end_row": ("max", "row + 1"),
    "head": ("min", f"if(kind & {_STAYS_INSIDE} = 0, row + 1, NULL)"),
    "last_mark": ("max", _MARK),
    "first": ("max", rf"if({_IS_FIRST_RECORD}, substring_index(line, '\r', 1), NULL)"),
    "garbled": ("max", f"encoding = {GARBLED}"),
    "first_cut": ("min", f"if(encoding = {CUT}, feeds + 1, NULL)"),
}
# Evaluated for both initial states. A line starts a record unless it is blank or starts in quotes.
_STRETCH_OUTCOMES = f"""
    transform(array(0, 1), state -> aggregate(
        marks,
        named_struct(
            'inside', state, 'next', first_row, 'foreseen', true, 'records', end_row - first_row),
        (s, mark) -> named_struct(
            'inside', int(shiftright(mark, s.inside) & 1),
            'next', shiftright(mark, {_MARK_BITS}) + 1,
            'foreseen', s.foreseen AND CASE
                WHEN s.inside = 0 THEN (mark & {_SEEMS_FILLER} > 0) = (mark & {_BLANK} > 0)
                ELSE mark & {_SEEMS_FILLER} > 0 AND shiftright(mark, {_MARK_BITS}) = s.next END,
            'records', s.records - CASE
                WHEN s.inside = 1 THEN shiftright(mark, {_MARK_BITS}) + 1 - s.next
                WHEN mark & {_BLANK} > 0 THEN 1 ELSE 0 END),
        s -> named_struct(
            'inside', s.inside,
            'records', s.records - s.inside * (end_row - s.next),
            'foreseen', s.foreseen AND (s.inside = 0 OR s.next = end_row))
    ))
"""
_SPLIT_OUTCOMES = """
    transform(array(0, 1), state -> aggregate(
        stretches.outcomes,
        named_struct('inside', state, 'records', 0L, 'foreseen', true),
        (s, next) -> named_struct(
            'inside', next[s.inside].inside,
            'records', s.records + next[s.inside].records,
            'foreseen', s.foreseen AND next[s.inside].foreseen)
    ))
"""


class CsvSplit(NamedTuple):
    """An input split that begins at byte offset ``start``.

    Its first ``head`` lines continue a record that started in split ``owner``. ``foreseen`` is true
    if ``is_likely_non_record_start`` classifies all of its lines correctly.
    """

    number: int
    start: int
    records_before: int
    feeds_before: int
    head: int
    owner: int
    foreseen: bool


class CsvFile(NamedTuple):
    """Index of a non-empty file, with its count of complete ``records`` and its ``first`` record.

    ``simple`` is true if each line is one record. ``unfinished`` describes any truncation.
    """

    path: str
    first: str | None
    records: int
    simple: bool
    unfinished: str | None
    fault: str | None
    splits: tuple[CsvSplit, ...]


class FileLineCounts(NamedTuple):
    """Line counts of a UTF-8 file that an earlier pass found to have one record per line.

    ``lines`` holds the start offset and line count of each split, for split size ``split_bytes``.
    """

    path: str
    size: int
    first: str
    split_bytes: int
    lines: tuple[tuple[int, int], ...]


def is_likely_non_record_start(width: int | None) -> Column:
    """Predict whether ``line`` is blank or a continuation line rather than a record start."""
    return ~looks_like_record_start(F.col("line"), width) if width else F.lit(False)


def index_files(
    lines: DataFrame, growing: bool, width: int | None = None
) -> list[CsvFile]:
    """Index the files in the output of ``SplitReader.lines``.

    ``first`` is only set when the first record is exactly the file's first line.

    In ``growing`` files (still being appended to), only a line feed terminates a record. Otherwise
    EOF does too, and EOF inside a quoted field or a multi-byte character is reported as a fault.
    """
    summaries = enumerate(sorted(_summarise_splits(lines, width).collect()))
    summaries_by_path = groupby(summaries, key=lambda item: item[1].path)
    return [
        _merge_split_summaries(list(group), growing) for _, group in summaries_by_path
    ]


def index_counted_files(counted: Iterable[FileLineCounts]) -> list[CsvFile]:
    """Build the same index as ``index_files`` from known line counts, without reading the files."""
    files, split_numbers = [], count()
    for file in sorted(counted):
        splits, record_count, owner = [], 0, -1
        for start, line_count in file.lines:
            splits.append(
                CsvSplit(
                    next(split_numbers),
                    start,
                    record_count,
                    record_count,
                    0,
                    owner,
                    True,
                )
            )
            record_count = record_count + line_count
            owner = splits[-1].number
        files.append(
            CsvFile(
                file.path, file.first, record_count, True, None, None, tuple(splits)
            )
        )
    return files


def _summarise_splits(lines: DataFrame, width: int | None) -> DataFrame:
    line = F.col("line")
    split_keys = ["path", "start", "size"]
    flag_conditions = {
        _OPENS: ends_inside_quotes(line),
        _STAYS_INSIDE: ends_inside_quotes(line, starts_inside=True),
        _BLANK: line.isin("", "\r"),
        _SEEMS_FILLER: is_likely_non_record_start(width),
    }
    sorted_marks = (
        f"sort_array(collect_list(if(kind = {_STAYS_INSIDE}, NULL, {_MARK}))) AS marks"
    )
    stretch_aggs = (
        f"{agg_func}({expr}) AS {name}" for name, (agg_func, expr) in _TOTALS.items()
    )
    sorted_stretches = (
        "sort_array(collect_list(struct(first_row, outcomes))) AS stretches"
    )
    split_aggs = (
        f"{agg_func}({name}) AS {name}" for name, (agg_func, _) in _TOTALS.items()
    )
    return (
        lines.withColumn(
            "kind",
            sum(
                flag * condition.cast("int")
                for flag, condition in flag_conditions.items()
            ),
        )
        .groupBy(*split_keys, F.expr(f"row - row % {STRETCH_LINES} AS first_row"))
        .agg(*map(F.expr, [sorted_marks, *stretch_aggs]))
        .withColumn("outcomes", F.expr(_STRETCH_OUTCOMES))
        .groupBy(*split_keys)
        .agg(*map(F.expr, [sorted_stretches, *split_aggs]))
        .selectExpr(*split_keys, *_TOTALS, f"{_SPLIT_OUTCOMES} AS outcomes")
    )


def _merge_split_summaries(
    summaries: Sequence[tuple[int, Row]], growing: bool
) -> CsvFile:
    splits = []
    in_quotes = 0
    record_count = 0
    line_feeds = 0
    owner = -1
    for split_number, split in summaries:
        if split.start_row:
            raise RuntimeError(
                "pinned spark.sql.files settings make several splits share a task"
            )
        continuation_lines = (split.head or split.end_row) if in_quotes else 0
        in_quotes, records_started, heuristic_verified = split.outcomes[in_quotes]
        splits.append(
            CsvSplit(
                split_number,
                split.start,
                record_count,
                line_feeds,
                continuation_lines,
                owner,
                heuristic_verified,
            )
        )
        record_count = record_count + records_started
        line_feeds = line_feeds + split.feeds
        owner = split_number if records_started else owner

    *earlier_splits, last_split = all_splits = [split for _, split in summaries]
    # Byte counts assume a line feed after every line, so the sum is one too high if the last has none.
    size_diff = last_split.size - sum(split.bytes for split in all_splits)
    is_terminated = size_diff in (
        0,
        _BYTE_ORDER_MARK_BYTES,
    ) or last_split.path.endswith(_COMPRESSED)
    has_partial_line = growing and not is_terminated
    truncation_reason = (
        _IN_CELL if in_quotes else _IN_RECORD if has_partial_line else None
    )
    complete_count = record_count - bool(
        in_quotes or (has_partial_line and not last_split.last_mark & _BLANK)
    )

    partial_line_no = last_split.feeds if has_partial_line else None
    has_truncated_char = any(
        split.first_cut for split in earlier_splits
    ) or last_split.first_cut not in (None, partial_line_no)
    if has_truncated_char or any(split.garbled for split in all_splits):
        error = "it is not UTF-8 text"
    else:
        error = None if growing else truncation_reason
    is_simple = record_count == sum(split.end_row for split in all_splits)
    first_record = all_splits[0].first if complete_count else None
    return CsvFile(
        last_split.path,
        first_record,
        complete_count,
        is_simple,
        truncation_reason,
        error,
        tuple(splits),
    )
