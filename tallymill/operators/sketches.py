"""Approximate traffic metrics from bounded-size sketches, for when a full shuffle is too costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.traffic import request_date
from tallymill.runtime.workspace import materialize

# 2**14 hashes take 128 kB and give a standard error of 0.8%. Smaller sets are counted exactly.
SKETCH_LOG_SIZE = 14
TRACKED_URLS = 10_000
# Error bound as a fraction of all log lines: the frequent-items sketch error (under
# 3 / TRACKED_URLS) plus the error from keeping only the top half of its items (2 / TRACKED_URLS).
URL_COUNT_ERROR = 5 / TRACKED_URLS
# A KLL sketch of this size has a rank error below 0.1% of the group's rows.
QUANTILE_SKETCH_SIZE = 4_096
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_MERGE_FAN_IN = 256


def daily_ip_sketches(traffic: DataFrame) -> DataFrame:
    """Return the exact request count and a theta sketch of the IP addresses for each day.

    A theta sketch depends only on the set of addresses, not on their order or duplicates.
    """
    # Sketches ignore empty strings, so hash first to count an empty address like any other value.
    sketch = F.theta_sketch_agg(F.xxhash64("ip"), SKETCH_LOG_SIZE)
    return (
        traffic.dropna(subset=["ip", "ts"])
        .groupBy(request_date())
        .agg(F.count("*").alias("requests"), sketch.alias("sketch"))
    )


def unique_ips_by_period(sketches_df: DataFrame) -> DataFrame:
    """Return request counts and approximate distinct IP counts per day, per week and overall."""
    period_starts = {
        "day": F.col("request_date"),
        "week": F.trunc("request_date", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    merged_sketch = F.theta_union_agg("sketch", SKETCH_LOG_SIZE)
    return (
        sketches_df.select(F.inline(F.array(*periods)), "requests", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.theta_sketch_estimate(merged_sketch).alias("unique_ips"),
        )
    )


def approx_frequent_urls(log_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find URLs on at least ``min_share`` of the log lines in one pass, shuffling only sketches.

    There are no false negatives, but URLs just below the threshold may be included.
    """
    if min_share <= 2 * URL_COUNT_ERROR:
        raise ValueError(f"the sketch cannot resolve a share of {min_share}")
    # Merge sketches per group of tasks, so that no single task has to receive all of them.
    task_group = F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
    top_urls = F.expr(f"approx_top_k(url, {TRACKED_URLS // 2}, {TRACKED_URLS})")
    summaries_df = materialize(
        log_df.select("url", task_group.alias("task_group"))
        .groupBy("task_group")
        .agg(top_urls.alias("leaders"), F.count("*").alias("lines"))
    )
    (total_lines,) = summaries_df.agg(sum_or_zero("lines")).first()
    return (
        summaries_df.select(F.inline("leaders"))
        .groupBy(F.col("item").alias("url"))
        .agg(F.sum("count").alias("requests"))
        .filter(F.col("requests") >= (min_share - URL_COUNT_ERROR) * total_lines)
        .withColumn("total_lines", F.lit(total_lines).cast("bigint"))
    )


def size_quantiles(traffic: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 response sizes per day and HTTP method.

    Each estimate is a value that occurs in its group; there is no interpolation.
    """
    sketch = F.kll_sketch_agg_bigint("response_size", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(QUANTILES.values()))
    )
    return (
        traffic.dropna(subset=["ts", "response_size"])
        .groupBy(request_date(), "method")
        .agg(
            F.count("*").alias("responses"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
