"""Queries that replay a table through a streaming job and return its final stored result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.exports import CELL_COLUMNS
from tallymill.operators.protection import decrypt_columns
from tallymill.plans.access_log import SPLIT_LINES
from tallymill.plans.sales import REVENUE
from tallymill.plans.settings import SAMPLE_KEY
from tallymill.plans.staging import replay_as_stream
from tallymill.plans.traffic import NUMBERED_VISITS
from tallymill.runtime import filesystem
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.tables import read_repartitioned, read_table
from tallymill.streaming import access_log, exports, sales, traffic, weather


def _read_output_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    return StoredTable.open(spark, filesystem.join(output, table)).read()


def stream_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic metrics, counting rows that arrive over two days late separately."""
    requests_df = read_table(spark, data_dir, "web_traffic")
    return _read_output_table(
        spark,
        replay_as_stream(requests_df, "file_date", traffic.follow_daily_figures),
        "daily",
    )


STREAM_TRAFFIC_DAILY_SQL = """
SELECT ts::DATE AS request_date, count(*) FILTER (NOT late) AS requests,
       count(*) FILTER (NOT late AND response_code = 404) AS not_found,
       coalesce(sum(response_size) FILTER (NOT late), 0)::BIGINT AS total_bytes,
       count(*) FILTER (late) AS late_requests
FROM (SELECT *, file_date - ts::DATE > 2 AS late FROM web_traffic WHERE ts IS NOT NULL) GROUP BY ALL
"""


def stream_traffic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests, including those redelivered in later files."""
    requests_df = read_table(spark, data_dir, "web_traffic")
    output = replay_as_stream(
        requests_df, "file_date", traffic.follow_distinct_requests
    )
    return _read_output_table(spark, output, "requests")


STREAM_TRAFFIC_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (file_date) FROM web_traffic"


def stream_traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sessions per IP, after late requests have extended or merged them."""
    requests_df = read_table(spark, data_dir, "web_traffic")
    return _read_output_table(
        spark,
        replay_as_stream(requests_df, "file_date", traffic.follow_sessions),
        "sessions",
    )


STREAM_TRAFFIC_SESSIONS_SQL = f"""
SELECT ip, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       count(*) FILTER (response_code >= 400) AS errors
FROM ({NUMBERED_VISITS}) GROUP BY ip, visit
"""


def stream_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each 5xx error to the next success for the same IP and URL within five minutes."""
    requests_df = read_table(spark, data_dir, "web_traffic")
    output = replay_as_stream(requests_df, "file_date", traffic.follow_error_recovery)
    return _read_output_table(spark, output, "recoveries")


STREAM_ERROR_RECOVERY_SQL = """
SELECT f.ip, f.url, f.ts AS failed_at, min(s.ts) AS recovered_at
FROM web_traffic f LEFT JOIN (FROM web_traffic WHERE response_code = 200) s
    ON s.ip = f.ip AND s.url = f.url AND s.ts > f.ts AND s.ts <= f.ts + INTERVAL 5 MINUTE
WHERE f.response_code BETWEEN 500 AND 599
  AND f.ip IS NOT NULL AND f.url IS NOT NULL AND f.ts IS NOT NULL
GROUP BY ALL
"""


def stream_access_log_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and 404 responses per HTTP method in ten-minute sliding windows."""
    log_df = read_repartitioned(spark, data_dir, "access_log")
    return _read_output_table(
        spark,
        replay_as_stream(log_df, "line_id", access_log.follow_log_windows, "text"),
        "windows",
    )


STREAM_ACCESS_LOG_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, utc_time) - to_minutes(earlier) AS window_start,
       coalesce(substr(f[6], 2), '') AS method, count(*) AS requests,
       count(*) FILTER (f[9] = '404') AS not_found
FROM ({SPLIT_LINES}), (VALUES (0), (5)) shifts(earlier) WHERE utc_time IS NOT NULL GROUP BY ALL
"""


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product and day, upserted incrementally from incoming CSV files."""
    sales_df = read_table(spark, data_dir, "product_sales")
    return _read_output_table(
        spark,
        replay_as_stream(sales_df, "file_date", sales.follow_sales, "csv"),
        "revenue",
    )


STREAM_SALES_UPSERT_SQL = f"""
SELECT product_name, sale_date, count(*) AS sales_count, {REVENUE} AS revenue,
       max(file_date) AS last_file_date
FROM product_sales WHERE product_name IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
"""


def stream_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each ``file_date`` on which a station set a record high temperature."""
    readings_df = read_table(spark, data_dir, "weather_readings")
    output = replay_as_stream(
        readings_df, "file_date", weather.follow_temperature_records
    )
    return _read_output_table(spark, output, "alerts")


STREAM_WEATHER_RECORDS_SQL = """
SELECT *, max(temperature) OVER (
    PARTITION BY station_id ORDER BY file_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS previous_record
FROM (
    SELECT station_id, file_date, max(temperature) AS temperature FROM weather_readings
    WHERE station_id IS NOT NULL AND isfinite(temperature) GROUP BY ALL
) QUALIFY previous_record IS NULL OR temperature > previous_record
"""


def stream_export_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt plaintext records as they arrive, then read them back and decrypt them."""
    records_df = read_repartitioned(spark, data_dir, "user_exports")
    output = replay_as_stream(
        records_df, "record_id", partial(exports.follow_plain_exports, key=SAMPLE_KEY)
    )
    reader = spark.read.schema(schemas.to_ddl(schemas.EXPORT_RECORDS))
    encrypted_df = reader.parquet(filesystem.join(output, "protected"))
    return decrypt_columns(
        encrypted_df.withColumn("email_token", F.col("email")), CELL_COLUMNS, SAMPLE_KEY
    )
