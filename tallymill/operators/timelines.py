"""Per-client time series: sessions, page transitions, retention, bursts and error recovery.

Traffic is skewed: one gateway IP can send a third of all requests. To avoid sorting all of a
client's requests in a single task, the operators partition by client and time bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.times import to_calendar_date, minutes, time_bucket
from tallymill.operators.joins import HotKeys
from tallymill.runtime.workspace import materialize

SESSION_GAP_MINUTES = 30
RECOVERY_MINUTES = 5
_BURST_BLOCK_MINUTES = 20
_RECOVERY_BLOCK_MINUTES = 60


def sessionise(traffic: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Group each IP's requests into sessions, split at gaps longer than ``gap_minutes``."""
    page_view = F.when(F.col("url").isNotNull(), F.struct("ts", "url"))
    fragments = session_fragments(
        traffic,
        gap_minutes,
        sum_or_zero("response_size").alias("total_bytes"),
        F.min(page_view).alias("entry_page"),
        F.max(page_view).alias("exit_page"),
    )
    return merge_fragments(
        fragments,
        gap_minutes,
        F.sum("total_bytes").alias("total_bytes"),
        F.min("entry_page")["url"].alias("entry_url"),
        F.max("exit_page")["url"].alias("exit_url"),
    )


def session_fragments(
    traffic: DataFrame, gap_minutes: int, *agg_exprs: Column
) -> DataFrame:
    """Pre-aggregate requests to one row per IP and time bucket of ``gap_minutes``.

    A bucket is too short to contain a session-ending gap, so each row belongs to one session.
    """
    return (
        traffic.dropna(subset=["ip", "ts"])
        .groupBy("ip", time_bucket(F.col("ts"), gap_minutes).alias("block"))
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count("*").alias("requests"),
            *agg_exprs,
        )
        .drop("block")
    )


def merge_fragments(
    fragments: DataFrame, gap_minutes: int, *agg_exprs: Column
) -> DataFrame:
    """Merge fragments or existing sessions that overlap or are at most ``gap_minutes`` apart."""
    ip_window = Window.partitionBy("ip").orderBy("started", "ended")
    prev_end = F.max("ended").over(ip_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fragments.withColumn(
            "after_pause", F.col("started") > prev_end + minutes(gap_minutes)
        )
        .withColumn("visit", F.count_if("after_pause").over(ip_window))
        .groupBy("ip", "visit")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("requests").alias("requests"),
            *agg_exprs,
        )
        .drop("visit")
    )


def page_transitions(
    traffic: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Count transitions and distinct IPs for each pair of consecutive pages within a session.

    Requests are deduplicated on IP, timestamp and URL, and timestamp ties are ordered by URL.
    ``share`` is the pair's fraction of all transitions from ``from_url``.
    """
    requests = traffic.select("ip", "ts", "url").dropna().distinct()
    bucket = time_bucket(F.col("ts"), gap_minutes).alias("block")
    page_views = requests.select("ip", bucket, F.struct("ts", "url").alias("page"))
    # Copy each bucket's first request into the previous bucket to capture transitions across the
    # boundary. The copy sorts last there, so it is only ever the target of a transition.
    boundary_rows = page_views.groupBy("ip", F.col("block") - 1).agg(F.min("page"))
    next_page = F.lead("page").over(Window.partitionBy("ip", "block").orderBy("page"))
    pairs = materialize(
        page_views.union(boundary_rows)
        .withColumn("next", next_page)
        .filter(F.col("next.ts") <= F.col("page.ts") + minutes(gap_minutes))
        .groupBy(F.col("page.url").alias("from_url"), F.col("next.url").alias("to_url"))
        .agg(F.count("*").alias("moves"), F.count_distinct("ip").alias("unique_ips"))
    )
    totals = pairs.groupBy("from_url").agg(
        F.sum("moves").alias("total"), F.count("*").alias("ways")
    )
    joined = HotKeys.from_counts(totals, "from_url", "ways").join(pairs, totals)
    return joined.select(*pairs.columns, F.expr("moves / total").alias("share"))


def weekly_retention(traffic: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, assigning each IP to the week it was first seen.

    Weeks start on Monday. Weeks with no activity from any cohort are omitted.
    """
    week = F.unix_date(F.trunc(to_calendar_date(F.col("ts")), "week"))
    valid_requests = traffic.dropna(subset=["ip", "ts"])
    clients = valid_requests.groupBy("ip").agg(F.collect_set(week).alias("own"))
    activity = clients.select(
        F.array_min("own").alias("cohort"), F.explode("own").alias("week")
    )
    counts = materialize(activity.groupBy("cohort", "week").count())
    # From here on, data size is bounded by the number of weeks, so collecting is safe.
    weeks = [row.week for row in counts.select("week").distinct().collect()]
    return (
        counts.groupBy("cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "active"
            )
        )
        .withColumn("week", F.explode(nested_literal(weeks, "array<int>")))
        .filter("week >= cohort")
        .selectExpr(
            "date_from_unix_date(cohort) AS cohort_week",
            "date_from_unix_date(week) AS active_week",
            "int((week - cohort) DIV 7) AS week_no",
            "active[cohort] AS cohort_size",
            "zeroifnull(active[week]) AS active_ips",
        )
        .withColumn("share", F.col("active_ips") / F.col("cohort_size"))
    )


def detect_rate_bursts(traffic: DataFrame, min_requests: int = 20) -> DataFrame:
    """Find IPs that send at least ``min_requests`` requests in 60 seconds, with their peak rate."""
    ts = F.col("ts")
    ts_counts = (
        traffic.dropna(subset=["ip", "ts"])
        .groupBy("ip", "ts")
        .agg(F.count("*").alias("n"))
    )
    bucket = time_bucket(ts, _BURST_BLOCK_MINUTES)
    # Replicate each bucket's last minute into the next bucket so the lookback spans the boundary.
    target_buckets = F.sequence(
        bucket, time_bucket(ts + minutes(1), _BURST_BLOCK_MINUTES)
    )
    # Subtracting two running sums takes linear time; a sliding frame is recomputed for every row.
    running_sum_sql = "sum(n) OVER (PARTITION BY ip, block ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    expired_count = F.expr(running_sum_sql.format("INTERVAL 60 SECONDS PRECEDING"))
    rate = F.expr(running_sum_sql.format("CURRENT ROW")) - F.coalesce(
        expired_count, F.lit(0)
    )
    return (
        ts_counts.withColumn("block", F.explode(target_buckets))
        .withColumn("load", rate)
        .filter((F.col("block") == bucket) & (F.col("load") >= min_requests))
        .groupBy("ip")
        .agg(
            F.max("load").alias("peak_requests"),
            F.min(F.struct(-F.col("load"), "ts"))["ts"].alias("peak_at"),
            F.sum("n").alias("burst_requests"),
        )
    )


def match_recoveries(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Match each distinct failure to the first later success within ``RECOVERY_MINUTES``.

    Both inputs have ``ip``, ``url`` and ``ts``. They are unioned and scanned in descending time
    order, which avoids a range join pairing each failure with every nearby success.
    """
    ts = F.col("ts")
    bucket = time_bucket(ts, _RECOVERY_BLOCK_MINUTES)
    target_buckets = F.sequence(
        time_bucket(ts - minutes(RECOVERY_MINUTES), _RECOVERY_BLOCK_MINUTES), bucket
    )
    keys = ["ip", "url", "block"]
    failure_events = failures.withColumn("block", bucket).select(*keys, "ts")
    success_events = successes.withColumn("block", F.explode(target_buckets)).select(
        *keys, "ts"
    )
    # Few successes follow a failure, so deduplicate and semi-join first to keep the sort small.
    candidates = success_events.distinct().join(
        failure_events.select(*keys).distinct(), keys, "semi"
    )
    timeline = (
        failure_events.withColumn("failed", F.lit(True))
        .unionByName(candidates.withColumn("failed", F.lit(False)))
        .distinct()
    )
    # Failures sort first on timestamp ties, so their frame holds only strictly later successes.
    lookahead = (
        Window.partitionBy(*keys)
        .orderBy(ts.desc(), F.desc("failed"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_recovered = F.col("next_success") <= ts + minutes(RECOVERY_MINUTES)
    return (
        timeline.withColumn(
            "next_success", F.min(F.when(~F.col("failed"), ts)).over(lookahead)
        )
        .filter("failed")
        .select(
            "ip",
            "url",
            ts.alias("failed_at"),
            F.when(is_recovered, F.col("next_success")).alias("recovered_at"),
        )
    )
