"""Read text files with deterministic input splits.

Spark sizes splits based on the input files and the available cores, and packs several splits into
one task. This module fixes the split size once and runs one task per split, so a position such as
"line 7 of the split at byte 4096" refers to the same line in every scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime import filesystem
from tallymill.runtime.session import (
    clone_session,
    estimate_size_bytes,
    get_split_size_bounds,
    task_count,
)
from tallymill.schemas import create_empty_df

LINE_SCHEMA = {
    "path": "string",
    "size": "bigint",
    "start": "bigint",
    "feeds": "bigint",
    "row": "bigint",
    "after_feed": "boolean",
    "encoding": "int",
    "line": "string",
}
# Values of ``encoding``: valid UTF-8, UTF-8 with a truncated last character, and invalid UTF-8.
VALID, CUT, GARBLED = range(3)
# Maximum input bytes per task. Sorting records takes about ten times their raw size in memory.
TASK_BYTES = 16 << 20

# monotonically_increasing_id stores the row index within a task in its low 33 bits.
_TASK_ROW_INDEX_SQL = f"monotonically_increasing_id() % {1 << 33}"
# Any truncated UTF-8 character can be completed by one of these suffixes.
_UTF8_COMPLETION_SUFFIXES = ("80", "8080", "A080", "808080", "908080")
_IS_TRUNCATED_UTF8_SQL = " OR ".join(
    f"is_valid_utf8(string(binary(value) || X'{suffix}'))"
    for suffix in _UTF8_COMPLETION_SUFFIXES
)
_ENCODING_STATUS_SQL = (
    f"if(is_valid_utf8(value), {VALID}, if({_IS_TRUNCATED_UTF8_SQL}, {CUT}, {GARBLED}))"
)
_SPLIT_AT_LONE_CR_SQL = r"""if(
    octet_length(substring_index(value, '\r', 1)) + 1 < octet_length(value),
    split(value, r'(?<=\r)(?!\z)'),
    array(value)
)"""


class SplitReader:
    """Reads all or a subset of the files under the given paths as ``LINE_SCHEMA`` rows.

    The split size defaults to the input size per core; pass ``split_bytes`` to override it. The
    session's limits apply in both cases, and the ``split_bytes`` attribute is the effective size.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], split_bytes: int | None = None
    ):
        # A scan takes its split size from the session that opened the files.
        self.spark = spark
        self._opener = clone_session(spark)
        self._all = self._open(paths)
        min_bytes, max_bytes = get_split_size_bounds(spark)
        self.total_bytes = estimate_size_bytes(self._all) if paths else 0
        bytes_per_core = self.total_bytes // spark.sparkContext.defaultParallelism
        target_bytes = min(
            split_bytes or max(bytes_per_core + 1, min_bytes), max_bytes, TASK_BYTES
        )
        # With minPartitionNum at its maximum, Spark uses openCostInBytes as the split size, and no
        # two splits fit into one task. This holds even if the platform has pinned the open cost.
        self._opener.conf.set("spark.sql.files.openCostInBytes", target_bytes)
        self._opener.conf.set("spark.sql.files.minPartitionNum", 2**31 - 1)
        self._opener.conf.unset("spark.sql.files.maxPartitionNum")
        self.split_bytes, _ = get_split_size_bounds(self._opener)

    def uris(self) -> list[str]:
        """Return the URIs of all input files, including empty ones."""
        return [] if self._all is None else self._all.inputFiles()

    def lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Return each ``line`` with its file's ``path`` and ``size`` and its split's ``start`` byte.

        Lines end at LF, CRLF or a lone CR; the CR is kept and the LF is stripped. ``row`` counts
        the preceding lines in the split and ``feeds`` the preceding LFs. ``after_feed`` is false
        for a line that follows a lone CR.
        """
        text_df = self._all if paths is None else self._open(paths)
        if text_df is None:
            return create_empty_df(self.spark, LINE_SCHEMA)
        metadata_columns = ["file_path", "file_size", "file_block_start"]
        base_exprs = [
            *(f"_metadata.{name}" for name in metadata_columns),
            f"{_ENCODING_STATUS_SQL} AS encoding",
        ]
        lines = (
            text_df.selectExpr(*base_exprs, f"{_TASK_ROW_INDEX_SQL} AS feeds", "value")
            .selectExpr(
                *metadata_columns,
                "feeds",
                "encoding",
                f"posexplode({_SPLIT_AT_LONE_CR_SQL})",
            )
            .selectExpr(
                *metadata_columns,
                "feeds",
                _TASK_ROW_INDEX_SQL,
                "pos = 0",
                "encoding",
                "col",
            )
        )
        # The union rebinds the plan to the caller's session.
        return create_empty_df(self.spark, LINE_SCHEMA).union(lines)

    def tasks_for(self, num_splits: int) -> int:
        """Return a task count for shuffling ``num_splits`` splits, at most ``TASK_BYTES`` per task."""
        min_tasks = math.ceil(
            num_splits / max(TASK_BYTES // max(self.split_bytes, 1), 1)
        )
        return max(min_tasks, min(num_splits, task_count(self.spark)))

    def _open(self, paths: Sequence[str]) -> DataFrame | None:
        if not paths:
            return None
        escaped_paths = [filesystem.escape_glob(path) for path in paths]
        return self._opener.read.text(
            escaped_paths, lineSep="\n", recursiveFileLookup=True
        )


def with_running_count(lines: DataFrame, flag: str, output_column: str) -> DataFrame:
    """Add a per-split running count of the lines for which ``flag`` is true.

    ``lines`` must contain every line of its files. To avoid the shuffle of a window function, each
    flagged line is temporarily duplicated, so the task's row index minus ``row`` gives the count.
    """
    exploded_df = lines.selectExpr(
        "*", f"explode(if({flag}, array(1, 0), array(0))) AS extra"
    )
    counted_df = exploded_df.selectExpr(
        "*", f"{_TASK_ROW_INDEX_SQL} - row AS {output_column}"
    )
    return counted_df.filter("extra = 0").drop("extra")
