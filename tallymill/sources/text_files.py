"""Read and write line-delimited UTF-8 text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import percent_decode
from tallymill.operators.ranking import number_rows
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import Workspace


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``line``, including blank lines and an unterminated last line."""
    return _read_text_files(spark, path).withColumnRenamed("value", "line")


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a ``position`` sort key that orders by file path, then by line order."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_block"),
    )
    return _read_text_files(spark, path).select(
        position.alias("position"), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``file_name`` and a unique ``line_id`` that increases within a file."""
    numbered_df = number_rows(read_lines_in_order(spark, path), ["position"], "line_id")
    file_name = percent_decode(F.substring_index("position.file_path", "/", -1))
    return numbered_df.select("line_id", file_name.alias("file_name"), "line")


def write_lines_by_file(lines: DataFrame, folder: str) -> None:
    """Write lines partitioned by ``file_name`` and ordered by ``line_id`` across part files."""
    sorted_df = lines.orderBy("file_name", "line_id").select("file_name", "line")
    sorted_df.write.partitionBy("file_name").text(folder)


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column, ordered by ``line_no``, to a single file at ``path``.

    Intended for reports. An existing file is overwritten only after the new content is complete.
    """
    spark = lines.sparkSession
    with Workspace(spark, "text-file") as workspace:
        folder = workspace.path("lines")
        lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
            folder
        )
        (part_file,) = filesystem.list_folder(spark, folder)
        filesystem.concatenate_files(spark, [part_file.path], path)


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    filesystem.require_input(spark, path)
    return spark.read.text(path, recursiveFileLookup=True)
