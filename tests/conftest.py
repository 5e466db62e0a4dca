"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators import joins
from tallymill.runtime.session import build_session
from tallymill.schemas import Schema, to_ddl
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a daylight saving time zone, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[3]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[Sequence[tuple], Schema | str], DataFrame]:
    """Return a factory that builds DataFrames from tuples without starting Python workers."""

    def create_df(rows: Sequence[tuple], schema: Schema | str) -> DataFrame:
        struct = StructType.fromDDL(
            schema if isinstance(schema, str) else to_ddl(schema)
        )
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-input code paths: salted keys, no broadcast joins and multi-task shuffles."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(joins, "FAN_OUT_ROWS_PER_TASK", 3)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)


@pytest.fixture
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Split even small files into many input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def losses(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Drop all shuffle output and cached blocks after every Parquet write and checkpoint."""
    java_context = spark.sparkContext._jsc
    loss_events = []

    def simulate_executor_loss():
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(java_context.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        loss_events.append(1)

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            simulate_executor_loss()
            return result

        return wrapper

    monkeypatch.setattr(
        ClassicFrame, "checkpoint", with_executor_loss(ClassicFrame.checkpoint)
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
    return loss_events


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    """Return the path of a dataset large enough for statistical checks."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest dataset with ``EDGE_CASE_ROWS`` appended and return its path."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        records = [dict(zip(sample.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
