"""Read Parquet tables from a data directory."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with at least one partition per core, for compute-heavy transformations.

    A large table already has enough splits and is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    # Spark splits files by size, but one task reads a whole row group, so other splits may be empty.
    num_row_groups = len(files) * _count_row_groups(spark, files[0]) if files else 0
    has_enough_partitions = (
        num_row_groups >= num_cores and df.rdd.getNumPartitions() >= num_cores
    )
    return df if has_enough_partitions else df.repartition(num_cores)


def _count_row_groups(spark: SparkSession, file_uri: str) -> int:
    fs, path = filesystem.resolve_path(spark, unquote(file_uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    with closing(
        reader_class.open(input_file_class.fromPath(path, fs.getConf()))
    ) as reader:
        return reader.getRowGroups().size()
