"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave it unset; it then gets a new temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = Workspace(
            spark, "tallymill", parent=Path(tempfile.gettempdir()).as_uri()
        ).root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, preserving partitioning and ordering."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, enabling size statistics and column pruning."""
    return Workspace(rows.sparkSession, prefix).store_new(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache an expensive DataFrame for reuse within the context. Lost blocks are recomputed.

    The cache is populated eagerly, so that concurrent actions do not each compute it and the
    planner knows its size and partitioning.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


class Workspace:
    """A uniquely named scratch directory that is owned by this run and deleted when it ends.

    This is the only code in the library that deletes files, and it never deletes anything
    outside the directory that it created.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.spark = spark
        root_dir = filesystem.join(
            parent or get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
        )
        self.root = filesystem.qualify_path(spark, root_dir)
        filesystem.make_folder(spark, self.root)
        fs, hadoop_path = filesystem.resolve_path(spark, self.root)
        fs.deleteOnExit(hadoop_path)
        self._tables: dict[str, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard(self.root)

    def path(self, *segments: str) -> str:
        """Build a path under the workspace root."""
        return filesystem.join(self.root, *segments)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as Parquet and read them back, dropping any earlier table of that name.

        Iterative algorithms use this instead of ``materialize`` because it also resets the
        planner's size estimates, which otherwise multiply with every join in every iteration.
        """
        table_dir = self.path(f"{name}-{uuid.uuid4().hex}")
        rows.write.parquet(table_dir)
        if name in self._tables:
            self.discard(self._tables[name])
        self._tables[name] = table_dir
        return self.spark.read.schema(rows.schema).parquet(
            filesystem.escape_glob(table_dir)
        )

    def store_new(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` under a unique name, so that later calls never replace the table."""
        return self.store(uuid.uuid4().hex, rows)

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory within this workspace."""
        qualified_path = filesystem.qualify_path(self.spark, path)
        if qualified_path != self.root and not qualified_path.startswith(
            f"{self.root}/"
        ):
            raise PermissionError(f"{path} is not part of the workspace {self.root}")
        fs, hadoop_path = filesystem.resolve_path(self.spark, qualified_path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"could not remove {path}")
