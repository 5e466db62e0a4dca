"""Reports on ``traffic(ip, ts, method, url, response_code, response_size)``.

Timestamps are timezone-naive and are used without conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.times import to_calendar_date, hour_start, hours
from tallymill.operators.joins import HotKeys
from tallymill.operators.ranking import top, top_per_group
from tallymill.runtime.workspace import materialize

OK = 200
NOT_FOUND = 404


def request_date() -> Column:
    """Return the calendar date of the request."""
    return to_calendar_date(F.col("ts")).alias("request_date")


def has_status(code: int) -> Column:
    """Return a predicate matching responses with the given status code."""
    return F.col("response_code") == code


def is_error() -> Column:
    """Return a predicate matching client and server errors."""
    return F.col("response_code") >= 400


def is_server_error() -> Column:
    """Return a predicate matching server errors (5xx)."""
    return F.col("response_code").between(500, 599)


def traffic_to_date(traffic: DataFrame) -> DataFrame:
    """Replace the ``ts`` column with ``request_date``."""
    return traffic.select(
        *(request_date() if name == "ts" else name for name in traffic.columns)
    )


def traffic_top_ips(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` IPs by number of requests with a non-null URL."""
    return busiest_ips(
        traffic.groupBy("ip").agg(F.count("url").alias("request_count")), k
    )


def busiest_ips(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``request_count``, breaking ties by ascending IP."""
    return top(counts, [F.desc("request_count"), F.asc_nulls_last("ip")], k)


def traffic_by_method(traffic: DataFrame) -> DataFrame:
    """Count requests per HTTP method. Null methods form a group with a count of 0."""
    return traffic.groupBy("method").agg(F.count("method").alias("method_count"))


def traffic_status_count(traffic: DataFrame, code: int = NOT_FOUND) -> DataFrame:
    """Return a single row with the number of responses with status ``code``."""
    return traffic.filter(has_status(code)).agg(F.count("*").alias("response_count"))


def traffic_daily_bytes(dated_traffic: DataFrame) -> DataFrame:
    """Sum response bytes per day, sorted by date. Expects the output of ``traffic_to_date``."""
    return (
        dated_traffic.groupBy("request_date")
        .agg(F.sum("response_size").alias("total_response_size"))
        .orderBy(F.asc_nulls_last("request_date"))
    )


def client_totals(traffic: DataFrame) -> DataFrame:
    """Aggregate request count, 404 count, bytes, and first and last timestamps per IP."""
    return (
        traffic.dropna(subset=["ip"])
        .groupBy("ip")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(has_status(NOT_FOUND)).alias("not_found"),
            sum_or_zero("response_size").alias("total_bytes"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def daily_top_urls(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most requested URLs with visitor counts; ties by descending URL."""
    counts = (
        traffic.dropna(subset=["ts", "url"])
        .groupBy(request_date(), "url")
        .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("visitors"))
    )
    top_urls = top_per_group(
        counts, ["request_date"], [F.desc("requests"), F.desc("url")], k
    )
    return top_urls.select("request_date", "slot", "url", "requests", "visitors")


def broken_urls(traffic: DataFrame) -> DataFrame:
    """Find URLs that ever returned a 404, with the time of the first 404 since their last 200."""
    url_requests = traffic.dropna(subset=["url"])
    url_stats = materialize(
        url_requests.groupBy("url")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(has_status(NOT_FOUND)).alias("not_found"),
            F.max(F.when(has_status(OK), F.col("ts"))).alias("last_ok"),
        )
        .filter(F.col("not_found") > 0)
    )
    not_found_requests = url_requests.filter(has_status(NOT_FOUND)).select(
        "url", "ip", "ts"
    )
    is_after_last_ok = F.col("last_ok").isNull() | (F.col("ts") > F.col("last_ok"))
    return (
        HotKeys.from_counts(url_stats, "url", "not_found")
        .join(not_found_requests, url_stats)
        .groupBy(*url_stats.columns)
        .agg(
            F.count_distinct("ip").alias("clients_hit"),
            F.min(F.when(is_after_last_ok, F.col("ts"))).alias("missing_since"),
        )
        .select(
            "url", "requests", "not_found", "clients_hit", "last_ok", "missing_since"
        )
    )


def status_rollup(traffic: DataFrame) -> DataFrame:
    """Roll up requests, distinct IPs and bytes by date, method and status, with subtotals.

    ``detail`` is the number of those three columns a row is grouped by.
    """
    dimensions = ["request_date", "method", "response_code"]
    # The rollup expands each input row into four, so pre-aggregate per client first.
    per_client = (
        traffic_to_date(traffic)
        .groupBy(*dimensions, "ip")
        .agg(
            F.count("*").alias("requests"), F.sum("response_size").alias("total_bytes")
        )
    )
    return (
        per_client.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
            F.sum("requests").alias("requests"),
            F.count_distinct("ip").alias("unique_ips"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .select("detail", *dimensions, "requests", "unique_ips", "total_bytes")
    )


def error_spikes(traffic: DataFrame, factor: int = 3, min_errors: int = 5) -> DataFrame:
    """Count hourly server errors and flag rates above ``factor`` times the prior 24 hours' rate."""
    hourly = (
        traffic.dropna(subset=["ts"])
        .groupBy(hour_start(F.col("ts")).alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("errors"),
        )
    )
    # Replicate each hour's counts to the next 24 hours to avoid an unpartitioned window.
    replicated = hourly.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(24))))
    is_current = F.col("age") == 0
    count_cols = ["requests", "errors"]
    with_baseline = (
        replicated.groupBy((F.col("hour") + hours(F.col("age"))).alias("hour_start"))
        .agg(
            *(sum_or_zero(F.when(is_current, F.col(c))).alias(c) for c in count_cols),
            *(
                sum_or_zero(F.when(~is_current, F.col(c))).alias(f"prior_{c}")
                for c in count_cols
            ),
        )
        .filter(F.col("requests") > 0)
    )
    # Cast to decimal because the product of two large counts can overflow 64 bits.
    exceeds_baseline = F.col("errors").cast("decimal(19,0)") * F.col(
        "prior_requests"
    ) > ((factor * F.col("prior_errors")).cast("decimal(19,0)") * F.col("requests"))
    return with_baseline.withColumn(
        "is_spike", (F.col("errors") >= min_errors) & exceeds_baseline
    )
