"""Versioned job outputs: each run publishes a new edition instead of overwriting the last one.

    <output>/edition-000001/...     superseded
    <output>/edition-000002/...     current: the highest-numbered edition with a _COMPLETE marker

Spark's overwrite mode deletes before it writes, so a failed rerun leaves no output and a mistyped
path destroys unrelated data. With editions, a rerun only becomes visible once it has succeeded.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime import filesystem
from tallymill.runtime.concurrency import map_concurrently
from tallymill.schemas import quoted

_COMPLETION_MARKER = "_COMPLETE"
_EDITION_NAME_PATTERN = re.compile(r"edition-([0-9]+)")


class Edition:
    """The output of one run, committed when its ``with`` block exits without an exception."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        edition_number = max(_list_editions(spark, output), default=0) + 1
        self.folder = filesystem.join(output, f"edition-{edition_number:06d}")
        self.tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Edition":
        filesystem.write_small_file(self.spark, self.path("_STARTED"), "")
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *_exc_info: object
    ) -> None:
        if exc_type is None:
            filesystem.write_small_file(self.spark, self.path(_COMPLETION_MARKER), "")

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the edition folder."""
        return filesystem.join(self.folder, name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write a Parquet table and read it back. Part files preserve the order of ``rows``.

        With ``rebalance``, a partitioned table is shuffled before writing, which is worthwhile
        when it has many partitions.
        """
        output_df = (
            rows.hint("rebalance", partition_by) if partition_by and rebalance else rows
        )
        output_df.write.parquet(self.path(name), partitionBy=partition_by)
        reader = self.spark.read.schema(rows.schema)
        stored_df = reader.parquet(filesystem.escape_glob(self.path(name)))
        self.tables[name] = stored_df.select(*map(quoted, rows.columns))
        return self.tables[name]

    def write_all(self, **tables: DataFrame) -> None:
        """Write several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )


def get_latest_edition(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest complete edition."""
    for _, folder in sorted(_list_editions(spark, output).items(), reverse=True):
        if filesystem.exists(spark, filesystem.join(folder, _COMPLETION_MARKER)):
            return folder
    raise FileNotFoundError(f"{output} holds no complete edition")


def read_latest_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a Parquet table from the latest complete edition."""
    folder = filesystem.join(get_latest_edition(spark, output), name)
    return spark.read.parquet(filesystem.escape_glob(folder))


def _list_editions(spark: SparkSession, output: str) -> dict[int, str]:
    entries = filesystem.list_folder(spark, output)
    return {
        int(match[1]): entry.path
        for entry in entries
        if (match := _EDITION_NAME_PATTERN.fullmatch(entry.name))
    }
