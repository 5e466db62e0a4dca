"""Helpers that stage stored tables, unmodified, as input files and batches for jobs."""

import uuid
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.runtime import filesystem
from tallymill.runtime.concurrency import map_concurrently
from tallymill.runtime.file_parts import join_parts
from tallymill.runtime.workspace import Workspace
from tallymill.sources.csv_files import write_csv
from tallymill.sources.tables import read_repartitioned
from tallymill.streaming.arrivals import LandingZone

STREAM_BATCH_COUNT = 3


def stage_csv(workspace: Workspace, data_dir: str, table: str) -> str:
    """Export a table as CSV files with a header and return the output directory."""
    return write_csv(
        read_repartitioned(workspace.spark, data_dir, table), workspace.path(table)
    )


def stage_csvs(workspace: Workspace, data_dir: str, *tables: str) -> list[str]:
    """Export several tables as CSV concurrently and return their output directories."""
    return map_concurrently(
        workspace.spark, partial(stage_csv, workspace, data_dir), tables
    )


def stage_lines(workspace: Workspace, name: str, df: DataFrame) -> str:
    """Export the ``line`` column as text files and return the output directory."""
    df.select("line").write.text(workspace.path(name))
    return workspace.path(name)


def stage_single_files(
    workspace: Workspace, lines_df: DataFrame, end: str = "\r\n"
) -> dict[str, str]:
    """Write one file per ``file_name`` containing its ``line`` values sorted by ``position``.

    Lines are terminated by ``end``. Large files are written in parallel as consecutive part
    files and then concatenated. The order of lines with the same position is undefined.
    Returns a mapping from file name to path.
    """
    spark = workspace.spark
    output_dir = workspace.path(f"files-{uuid.uuid4().hex}")
    # The salt spreads lines with the same position, even duplicates, across partitions and is
    # deterministic across task retries.
    salted_df = lines_df.withColumn("lot", F.xxhash64("line", F.spark_partition_id()))
    partitioned_df = salted_df.repartitionByRange("file_name", "position", "lot")
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "position").select(
        "file_name", "line"
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(
        output_dir, lineSep=end
    )

    paths, parts_by_target = {}, {}
    for entry in filesystem.list_folder(spark, output_dir):
        name = unquote(entry.name.partition("=")[2])
        parts = sorted(
            filesystem.list_folder(spark, entry.path), key=_parse_task_number
        )
        paths[name] = parts[0].path
        if len(parts) > 1:
            paths[name] = filesystem.join(
                entry.path, parts[0].name.replace("-", "-joined-", 1)
            )
            parts_by_target[paths[name]] = [part.path for part in parts]
    join_parts(workspace, parts_by_target)
    return paths


def split_into_ranges(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of a date or integer column with no nulls."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return [df] * num_ranges
    lower_bounds = [
        min_value + (max_value - min_value) * i // num_ranges for i in range(num_ranges)
    ]
    value = F.col(column)
    bounded_dfs = [
        df.filter((value >= start) & (value < end))
        for start, end in pairwise(lower_bounds)
    ]
    return [*bounded_dfs, df.filter(value >= lower_bounds[-1])]


def replay_as_stream(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[LandingZone, str], StreamingQuery],
    file_format: str = "parquet",
) -> str:
    """Replay a table as a stream in ``arrival_column`` order and return the output directory.

    The streaming query stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    workspace = Workspace(spark, "stream")
    landing_zone = LandingZone(spark, workspace.path("landing"), file_format)
    for batch_index, batch_df in enumerate(
        split_into_ranges(df, arrival_column, STREAM_BATCH_COUNT)
    ):
        batch_dir = filesystem.join(landing_zone.folder, f"delivery-{batch_index}")
        if file_format == "csv":
            write_csv(batch_df, batch_dir)
        elif file_format == "text":
            batch_df.select("line").write.text(batch_dir)
        else:
            batch_df.write.parquet(batch_dir)
        start_query(landing_zone, workspace.path("output")).awaitTermination()
    return workspace.path("output")


def _parse_task_number(part: filesystem.DirectoryEntry) -> int:
    return int(part.name.split("-")[1])
