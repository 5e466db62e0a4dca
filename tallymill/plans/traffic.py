"""Queries on ``web_traffic``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import estimates, logs, merges, reports
from tallymill.models.clients import score_clients
from tallymill.operators import sketches, timelines, traffic
from tallymill.operators.inspection import union_tables
from tallymill.plans.settings import SEED
from tallymill.plans.staging import split_into_ranges, stage_csv
from tallymill.runtime.workspace import Workspace
from tallymill.sources.tables import read_table

NUMBERED_VISITS = """
SELECT *, sum(after_pause::INT) OVER (PARTITION BY ip ORDER BY ts) AS visit
FROM (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE, true)
        AS after_pause
    FROM web_traffic WHERE ip IS NOT NULL AND ts IS NOT NULL
)
"""


def _read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_traffic")


def traffic_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with their timestamps truncated to dates."""
    return traffic.traffic_to_date(_read_traffic(spark, data_dir).drop("file_date"))


TRAFFIC_TO_DATE_SQL = """
SELECT ip, ts::DATE AS request_date, method, url, response_code, response_size FROM web_traffic
"""


def traffic_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IP addresses by request count."""
    return traffic.traffic_top_ips(_read_traffic(spark, data_dir))


TRAFFIC_TOP_IPS_SQL = """
SELECT ip, count(url) AS request_count FROM web_traffic
GROUP BY ALL ORDER BY request_count DESC, ip NULLS LAST LIMIT 10
"""


def traffic_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP method."""
    return traffic.traffic_by_method(_read_traffic(spark, data_dir))


TRAFFIC_BY_METHOD_SQL = """
SELECT method, count(method) AS method_count FROM web_traffic GROUP BY ALL
"""


def traffic_status_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses."""
    return traffic.traffic_status_count(_read_traffic(spark, data_dir))


TRAFFIC_STATUS_COUNT_SQL = """
SELECT count(*) AS response_count FROM web_traffic WHERE response_code = 404
"""


def traffic_daily_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum response bytes per day, ordered by date."""
    return traffic.traffic_daily_bytes(traffic_to_date(spark, data_dir))


TRAFFIC_DAILY_BYTES_SQL = """
SELECT ts::DATE AS request_date, sum(response_size)::BIGINT AS total_response_size
FROM web_traffic GROUP BY ALL ORDER BY request_date NULLS LAST
"""


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic report on CSV files and union its sections into one DataFrame."""
    workspace = Workspace(spark, "traffic-report")
    csv_files = stage_csv(workspace, data_dir, "web_traffic")
    report = reports.traffic_report(spark, csv_files, workspace.path("report"))
    date_label = F.col("request_date").cast("string")
    sections = {
        "top_ip": report["top_ips"],
        "method": report["methods"],
        "not_found": report["not_found"].select(
            F.lit(str(traffic.NOT_FOUND)), "response_count"
        ),
        "daily_bytes": report["daily_bytes"].select(date_label, "total_response_size"),
    }
    return union_tables(
        {name: df.toDF("label", "total") for name, df in sections.items()}, "section"
    )


TRAFFIC_REPORT_SQL = f"""
SELECT 'top_ip' AS section, ip AS label, request_count AS total FROM ({TRAFFIC_TOP_IPS_SQL})
UNION ALL SELECT 'method', * FROM ({TRAFFIC_BY_METHOD_SQL})
UNION ALL SELECT 'not_found', '404', * FROM ({TRAFFIC_STATUS_COUNT_SQL})
UNION ALL SELECT 'daily_bytes', request_date::VARCHAR, total_response_size
          FROM ({TRAFFIC_DAILY_BYTES_SQL})
"""


def traffic_by_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests partitioned by day and read them back."""
    output_dir = Workspace(spark, "traffic-by-day").root
    return logs.partition_traffic_by_day(_read_traffic(spark, data_dir), output_dir)[
        "traffic"
    ]


TRAFFIC_BY_DAY_TABLE_SQL = TRAFFIC_TO_DATE_SQL


def traffic_client_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily files in three runs, the last replaying all files; return per-IP totals."""
    table_dir = Workspace(spark, "client-merge").root
    requests_df = _read_traffic(spark, data_dir)
    early_df, _, late_df = split_into_ranges(requests_df, "file_date", 3)
    merges.merge_clients(late_df, table_dir)
    # Simulate a run that fails between write and commit; the next call retries it.
    merges.stage_client_totals(early_df, table_dir)
    merges.merge_clients(early_df, table_dir)
    return merges.merge_clients(requests_df, table_dir)


TRAFFIC_CLIENT_MERGE_SQL = """
SELECT ip, count(*) AS requests, count(*) FILTER (response_code = 404) AS not_found,
       coalesce(sum(response_size), 0)::BIGINT AS total_bytes,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM web_traffic WHERE ip IS NOT NULL GROUP BY ALL
"""


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP address's sessions with their length, entry page and exit page."""
    return timelines.sessionise(_read_traffic(spark, data_dir))


TRAFFIC_SESSIONS_SQL = f"""
SELECT ip, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       coalesce(sum(response_size), 0)::BIGINT AS total_bytes,
       first(url ORDER BY ts, url) FILTER (url IS NOT NULL) AS entry_url,
       last(url ORDER BY ts, url) FILTER (url IS NOT NULL) AS exit_url
FROM ({NUMBERED_VISITS}) GROUP BY ip, visit
"""


def traffic_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return timelines.page_transitions(_read_traffic(spark, data_dir))


TRAFFIC_PAGE_TRANSITIONS_SQL = """
SELECT from_url, to_url, count(*) AS moves, count(DISTINCT ip) AS unique_ips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM (
    SELECT ip, url AS from_url, lead(url) OVER visit AS to_url, ts, lead(ts) OVER visit AS next_ts
    FROM (SELECT DISTINCT ip, ts, url FROM web_traffic) WHERE COLUMNS(*) IS NOT NULL
    WINDOW visit AS (PARTITION BY ip ORDER BY ts, url)
) WHERE next_ts <= ts + INTERVAL 30 MINUTE GROUP BY from_url, to_url
"""


def traffic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of IP addresses, with cohorts defined by week of first visit."""
    return timelines.weekly_retention(_read_traffic(spark, data_dir))


TRAFFIC_RETENTION_SQL = """
WITH active AS (
    SELECT week, min(week) OVER (PARTITION BY ip) AS cohort_week FROM (
        SELECT DISTINCT ip, date_trunc('week', ts)::DATE AS week FROM web_traffic
        WHERE ip IS NOT NULL AND ts IS NOT NULL
    )
)
SELECT cohort_week, active_week, ((active_week - cohort_week) // 7)::INT AS week_no,
       count(*) FILTER (week = cohort_week) AS cohort_size,
       count(*) FILTER (week = active_week) AS active_ips, active_ips / cohort_size AS share
FROM active JOIN (SELECT DISTINCT week AS active_week FROM active) ON active_week >= cohort_week
GROUP BY cohort_week, active_week
"""


def traffic_rate_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that send at least 20 requests within a one-minute sliding window."""
    return timelines.detect_rate_bursts(_read_traffic(spark, data_dir))


TRAFFIC_RATE_BURSTS_SQL = """
SELECT ip, max(recent) AS peak_requests, first(ts ORDER BY recent DESC, ts) AS peak_at,
       count(*) AS burst_requests
FROM (
    SELECT ip, ts,
           count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS recent
    FROM web_traffic WHERE ip IS NOT NULL AND ts IS NOT NULL
) WHERE recent >= 20 GROUP BY ip
"""


def traffic_daily_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested URLs per day."""
    return traffic.daily_top_urls(_read_traffic(spark, data_dir))


TRAFFIC_DAILY_TOP_URLS_SQL = """
SELECT request_date,
       row_number() OVER (PARTITION BY request_date ORDER BY requests DESC, url DESC)::INT AS slot,
       url, requests, visitors
FROM (
    SELECT ts::DATE AS request_date, url, count(*) AS requests, count(DISTINCT ip) AS visitors
    FROM web_traffic WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY ALL
) QUALIFY slot <= 10
"""


def traffic_broken_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that returned a 404, with the time of the first 404 since their last 200."""
    return traffic.broken_urls(_read_traffic(spark, data_dir))


TRAFFIC_BROKEN_URLS_SQL = """
SELECT url, count(*) AS requests, count(*) FILTER (missed) AS not_found,
       count(DISTINCT ip) FILTER (missed) AS clients_hit, last_ok,
       min(ts) FILTER (missed AND (last_ok IS NULL OR ts > last_ok)) AS missing_since
FROM (
    SELECT *, response_code = 404 AS missed,
           max(if(response_code = 200, ts, NULL)) OVER (PARTITION BY url) AS last_ok
    FROM web_traffic WHERE url IS NOT NULL
) GROUP BY url, last_ok HAVING not_found > 0
"""


def traffic_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, distinct IPs and bytes by day, method and status, with subtotals."""
    return traffic.status_rollup(_read_traffic(spark, data_dir))


TRAFFIC_STATUS_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(request_date, method, response_code)))::INT AS detail,
       request_date, method, response_code, count(*) AS requests,
       count(DISTINCT ip) AS unique_ips, sum(response_size)::BIGINT AS total_bytes
FROM ({TRAFFIC_TO_DATE_SQL}) GROUP BY ROLLUP (request_date, method, response_code)
HAVING requests > 0
"""


def traffic_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 5xx errors per hour and flag error rate spikes relative to the preceding 24 hours."""
    return traffic.error_spikes(_read_traffic(spark, data_dir))


TRAFFIC_ERROR_SPIKES_SQL = """
SELECT *, errors >= 5 AND errors * prior_requests > 3 * prior_errors * requests AS is_spike
FROM (
    SELECT *, coalesce(sum(requests) OVER day_before, 0)::BIGINT AS prior_requests,
           coalesce(sum(errors) OVER day_before, 0)::BIGINT AS prior_errors
    FROM (
        SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
               count(*) FILTER (response_code BETWEEN 500 AND 599) AS errors
        FROM web_traffic WHERE ts IS NOT NULL GROUP BY ALL
    )
    WINDOW day_before AS (
        ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
"""


def approx_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per day, per week and overall from stored daily sketches."""
    output_dir = Workspace(spark, "visitors").root
    return estimates.count_visitors(_read_traffic(spark, data_dir), output_dir)[
        "unique_ips"
    ]


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per day and method."""
    return sketches.size_quantiles(_read_traffic(spark, data_dir))


def traffic_suspicious_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all IP addresses by how closely they behave like scanners or crawlers."""
    return score_clients(_read_traffic(spark, data_dir))


def traffic_synthetic_twin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic traffic with the source row count, using only a stored profile."""
    source_df = _read_traffic(spark, data_dir)
    workspace = Workspace(spark, "twin")
    profile_dir = workspace.path("profile")
    output_dir = workspace.path("twin")
    logs.profile_traffic(source_df, profile_dir)
    synthetic_df = logs.synthesize_traffic(
        spark, profile_dir, source_df.count(), output_dir, SEED
    )["traffic"]
    logs.compare_traffic(source_df, synthetic_df, workspace.path("report"))
    return synthetic_df
