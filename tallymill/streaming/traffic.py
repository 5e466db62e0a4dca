"""Streaming jobs for daily web request files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.times import to_calendar_date, minutes, time_bucket
from tallymill.operators import timelines
from tallymill.operators.joins import likely_matches
from tallymill.operators.totals import Reducer, merge_totals
from tallymill.operators.traffic import (
    NOT_FOUND,
    OK,
    has_status,
    is_error,
    is_server_error,
    request_date,
)
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import Workspace
from tallymill.schemas import TRAFFIC, with_file_date
from tallymill.sources.stored_table import LoadId, StoredTable
from tallymill.streaming.arrivals import LandingZone

DAILY_METRICS_SCHEMA = {
    "request_date": "date",
    "requests": "bigint",
    "not_found": "bigint",
    "total_bytes": "bigint",
    "late_requests": "bigint",
}
SESSIONS_SCHEMA = {
    "ip": "string",
    "started": "timestamp_ntz",
    "ended": "timestamp_ntz",
    "requests": "bigint",
    "errors": "bigint",
}
PAGE_REQUESTS_SCHEMA = {"ip": "string", "url": "string", "ts": "timestamp_ntz"}
RECOVERIES_SCHEMA = {
    "ip": "string",
    "url": "string",
    "failed_at": "timestamp_ntz",
    "recovered_at": "timestamp_ntz",
}

_FIRST_RECOVERY_REDUCER = Reducer(["ip", "url", "failed_at"], earliest=["recovered_at"])


def follow_daily_figures(
    landing: LandingZone, output: str, grace_days: int = 2
) -> StreamingQuery:
    """Upsert traffic metrics into ``daily`` and append late-arriving rows to ``late``.

    A row is late if its file is dated more than ``grace_days`` after the request.
    """
    daily_table = StoredTable(
        landing.spark, filesystem.join(output, "daily"), DAILY_METRICS_SCHEMA
    )
    late_table = StoredTable(
        landing.spark, filesystem.join(output, "late"), with_file_date(TRAFFIC)
    )
    is_late = F.datediff("file_date", to_calendar_date(F.col("ts"))) > grace_days

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        late_table.set_aside(batch_df.filter(is_late), load_id)
        metrics = batch_df.groupBy(request_date()).agg(
            F.count_if(~is_late).alias("requests"),
            F.count_if(~is_late & has_status(NOT_FOUND)).alias("not_found"),
            sum_or_zero(F.when(~is_late, F.col("response_size"))).alias("total_bytes"),
            F.count_if(is_late).alias("late_requests"),
        )
        daily_table.merge(
            metrics, lambda df: merge_totals(df, ["request_date"]), load_id
        )

    requests = landing.read(with_file_date(TRAFFIC)).dropna(subset=["ts"])
    return landing.for_each_batch(requests, process_batch, output)


def follow_distinct_requests(landing: LandingZone, output: str) -> StreamingQuery:
    """Append deduplicated requests to ``requests``, no matter how late a duplicate arrives."""
    table = StoredTable(
        landing.spark, filesystem.join(output, "requests"), TRAFFIC, _to_day("ts")
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Duplicates share a timestamp, so only the partitions in this batch need to be checked.
        partitions = set(table.periods()).intersection(table.periods_of(batch_df))
        candidates = likely_matches(
            table.read(partitions), batch_df.filter(table.in_periods(partitions))
        )
        existing_df = candidates.withColumn("is_new", F.lit(False))
        combined_df = existing_df.unionByName(
            batch_df.withColumn("is_new", F.lit(True))
        )
        deduplicated_df = combined_df.groupBy(*TRAFFIC).agg(
            F.bool_and("is_new").alias("is_new")
        )
        table.append(deduplicated_df.filter("is_new"), load_id)

    return landing.for_each_batch(
        landing.read(with_file_date(TRAFFIC)).select(*TRAFFIC), process_batch, output
    )


def follow_sessions(
    landing: LandingZone, output: str, gap_minutes: int = timelines.SESSION_GAP_MINUTES
) -> StreamingQuery:
    """Maintain ``sessions`` per IP address. A late request may extend a session or merge two."""
    folder = filesystem.join(output, "sessions")
    table = StoredTable(landing.spark, folder, SESSIONS_SCHEMA, _to_day("ended"))
    gap = minutes(gap_minutes)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with Workspace(landing.spark, "sessions") as workspace:
            error_count = F.count_if(is_error()).alias("errors")
            fragments = workspace.store_new(
                timelines.session_fragments(batch_df, gap_minutes, error_count)
            )
            affected_df = workspace.store_new(
                _find_sessions_within_gap(table, fragments, gap)
            )
            error_count = F.sum("errors").alias("errors")
            merged_df = timelines.merge_fragments(
                fragments.unionByName(affected_df), gap_minutes, error_count
            )
            partitions = table.periods_of(affected_df)
            unchanged_df = table.read(partitions).join(
                affected_df, ["ip", "started"], "anti"
            )
            table.replace(merged_df.unionByName(unchanged_df), partitions, load_id)

    requests = landing.read(with_file_date(TRAFFIC)).select("ip", "ts", "response_code")
    return landing.for_each_batch(
        requests.dropna(subset=["ip", "ts"]), process_batch, output
    )


def follow_error_recovery(landing: LandingZone, output: str) -> StreamingQuery:
    """Record each server error in ``recoveries`` with the client's next success on the same URL.

    Events may arrive out of order, so ``successes`` are stored too. Each batch appends its own
    matches, and the table's reducer keeps the earliest success for each error.
    """
    spark = landing.spark
    successes_table = StoredTable(
        spark, filesystem.join(output, "successes"), PAGE_REQUESTS_SCHEMA, _to_day("ts")
    )
    recoveries_table = StoredTable(
        spark,
        filesystem.join(output, "recoveries"),
        RECOVERIES_SCHEMA,
        _to_day("failed_at"),
        _FIRST_RECOVERY_REDUCER,
    )
    recovery_window = minutes(timelines.RECOVERY_MINUTES)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        new_successes = batch_df.filter(has_status(OK))
        new_failures = batch_df.filter(is_server_error())
        successes_table.append(new_successes, load_id)
        window_bounds = F.array(
            F.col("ts") - recovery_window, F.col("ts") + recovery_window
        )
        partitions = successes_table.periods_of(
            batch_df.select(F.explode(window_bounds).alias("ts"))
        )
        stored_failures = recoveries_table.read_unreduced(partitions).select(
            "ip", "url", F.col("failed_at").alias("ts")
        )
        failures = new_failures.select(*PAGE_REQUESTS_SCHEMA).union(
            _find_candidate_requests(stored_failures, new_successes, -recovery_window)
        )
        candidates = _find_candidate_requests(
            successes_table.read(partitions), failures, recovery_window
        )
        recoveries_table.append(
            timelines.match_recoveries(failures, candidates), load_id
        )

    requests = landing.read(with_file_date(TRAFFIC)).select(
        *PAGE_REQUESTS_SCHEMA, "response_code"
    )
    relevant_df = requests.dropna().filter(has_status(OK) | is_server_error())
    return landing.for_each_batch(relevant_df, process_batch, output)


def _find_sessions_within_gap(
    table: StoredTable, fragments: DataFrame, gap: Column
) -> DataFrame:
    """Return stored sessions within ``gap`` of the time range of their IP's new fragments."""
    bounds = (F.min("started") - gap).alias("since"), (F.max("ended") + gap).alias(
        "until"
    )
    since, until = (
        fragments.agg(*bounds)
        .selectExpr("string(date(since))", "string(until)")
        .first()
    )
    partitions = [day for day in table.periods() if since and day >= since]
    # A session that ends much later may still have started in range, so later partitions cannot be
    # pruned. Parquet statistics let this filter skip the irrelevant files.
    started_in_range = F.col("started") <= F.lit(until).cast("timestamp_ntz")
    candidates = likely_matches(
        table.read(partitions).filter(started_in_range), fragments.select("ip")
    )
    joined_df = candidates.join(fragments.groupBy("ip").agg(*bounds), "ip")
    return joined_df.filter("ended >= since AND started <= until").select(
        *SESSIONS_SCHEMA
    )


def _find_candidate_requests(
    stored_df: DataFrame, requests: DataFrame, offset: Column
) -> DataFrame:
    """Prefilter stored rows by each request's IP, URL and hours from ``ts`` to ``ts + offset``."""
    request_hour, offset_hour = (
        time_bucket(ts, 60) for ts in (F.col("ts"), F.col("ts") + offset)
    )
    join_keys = requests.select(
        "ip", "url", F.explode(F.sequence(request_hour, offset_hour)).alias("hour")
    )
    return likely_matches(stored_df.withColumn("hour", request_hour), join_keys).drop(
        "hour"
    )


def _to_day(timestamp_column: str) -> Column:
    return to_calendar_date(F.col(timestamp_column))
