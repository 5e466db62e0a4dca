"""Directory and small-file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import lru_cache
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not treat it as a glob pattern."""
    return "".join(f"\\{c}" if c in _GLOB_CHARACTERS else c for c in path)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and with ``..`` resolved."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a qualified path to the URI that Spark reports in ``_metadata.file_path``."""
    return resolve_path(spark, path)[1].toUri().toString()


def is_same_filesystem(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether both paths are on the same file system, as required for a rename."""
    return (
        resolve_path(spark, first)[0]
        .getUri()
        .equals(resolve_path(spark, second)[0].getUri())
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the size and modification time of a file or directory, for change detection."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def require_input(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern has no matches."""
    fs, hadoop_path = resolve_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"input path does not exist: {pattern}")


def list_folder(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List a directory's non-hidden entries sorted by name, or return ``[]`` if it is missing."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            entries.append(
                DirectoryEntry(name, join(folder, name), status.isDirectory())
            )
    return sorted(entries)


def is_empty_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is empty. Hidden files count as entries."""
    fs, hadoop_path = resolve_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) == 0


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def publish(spark: SparkSession, staged: str, destination: str) -> None:
    """Rename a staged file or directory to ``destination``, which must not exist yet."""
    fs, target_path = resolve_path(spark, destination)
    if fs.exists(target_path):
        raise FileExistsError(destination)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, staged)[1], target_path):
        raise OSError(f"could not rename {staged} to {destination}")


def concatenate_files(
    spark: SparkSession, sources: Sequence[str], destination: str
) -> None:
    """Concatenate ``sources`` into a temporary file, then rename it over ``destination``."""
    fs, target_path = resolve_path(spark, qualify_path(spark, destination))
    if fs.exists(target_path) and not is_file(spark, destination):
        raise IsADirectoryError(destination)
    _, temp_path = resolve_path(
        spark, join(target_path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    hadoop = spark._jvm.org.apache.hadoop
    with closing(fs.create(temp_path)) as output_stream:
        for source_fs, source_path in (resolve_path(spark, path) for path in sources):
            with closing(source_fs.open(source_path)) as input_stream:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, fs.getConf(), False
                )
    # A plain rename overwrites on the local file system, but HDFS needs the OVERWRITE option.
    if not fs.rename(temp_path, target_path):
        rename_enum = getattr(hadoop.fs, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, target_path, options)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small file, such as a metadata file, as UTF-8 text."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a small file, which must not exist yet."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
