"""An indexed lookup table of values for random sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.text import strip_whitespace
from tallymill.operators.joins import skew_safe_join
from tallymill.operators.ranking import number_rows
from tallymill.runtime.session import estimate_size_bytes
from tallymill.schemas import create_single_row_df

BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
# By default, Spark coalesces shuffle partitions smaller than this into one task anyway.
_ONE_TASK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Dictionary:
    """A lookup table of trimmed values in ``entry`` with a zero-based index in ``idx``.

    Duplicates are kept on purpose: a value is sampled in proportion to its number of lines.
    """

    entries: DataFrame
    size: int
    text_bytes: int

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Dictionary":
        """Build a dictionary from the ``line`` column, indexed in ``position`` order."""
        trimmed = lines.select(
            "position", strip_whitespace(F.col("line")).alias("entry")
        )
        if estimate_size_bytes(lines) <= _ONE_TASK_BYTES:
            # Sorting a single partition avoids a shuffle and the scan that samples range bounds.
            trimmed = trimmed.coalesce(1)
        entries = number_rows(trimmed, ["position"], "idx", start=0).select(
            "idx", "entry"
        )
        size, text_bytes = entries.agg(
            F.count("*"), sum_or_zero(F.octet_length("entry"))
        ).first()
        return cls(entries, size, text_bytes)

    @classmethod
    def from_values(cls, spark: SparkSession, values: Sequence[str]) -> "Dictionary":
        """Build a dictionary from an in-memory sequence, indexed in order."""
        lines = create_single_row_df(spark).select(
            F.posexplode(nested_literal(list(values), "array<string>"))
        )
        entries = lines.select(
            F.col("pos").cast("bigint").alias("idx"),
            strip_whitespace(F.col("col")).alias("entry"),
        )
        return cls(entries, len(values), sum(len(value.encode()) for value in values))

    def with_copies(self) -> DataFrame:
        """Return the entries with ``copies``, the number of occurrences of each value."""
        counts = self.entries.groupBy("entry").agg(F.count("*").alias("copies"))
        return skew_safe_join(self.entries, counts, "entry").select(
            "idx", "entry", "copies"
        )

    def for_join(self) -> DataFrame:
        """Return the entries, with a broadcast hint if their measured size is within the limit."""
        can_broadcast = (
            self.text_bytes + _ROW_OVERHEAD_BYTES * self.size <= BROADCAST_BYTES
        )
        return F.broadcast(self.entries) if can_broadcast else self.entries
