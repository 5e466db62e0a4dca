"""Spark session creation and helpers for parallelism, split sizes and size estimates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Encryption keys are binary literals; redact them from printed and logged query plans.
    "spark.sql.redaction.string.regex": "0x[0-9A-F]{32,}",
    # Capturing a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Query results do not depend on the default settings."""
    builder = SparkSession.builder.appName("tallymill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that its configuration can be changed without affecting other jobs."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions or the default parallelism, whichever is larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_split_size_bounds(spark: SparkSession) -> tuple[int, int]:
    """Return the session's minimum and maximum input split size for large files, in bytes."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    max_bytes = sql_conf.filesMaxPartitionBytes()
    return min(sql_conf.filesOpenCostInBytes(), max_bytes), max_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df``; for a plain scan, the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
