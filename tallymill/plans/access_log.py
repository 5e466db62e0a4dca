"""Queries on the raw lines in ``access_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.jobs import logs
from tallymill.operators import access_log, sketches
from tallymill.plans import lookups
from tallymill.plans.staging import stage_lines
from tallymill.runtime.workspace import Workspace
from tallymill.sources.tables import read_repartitioned, read_table
from tallymill.sources.text_files import read_numbered_lines

SPLIT_LINES = r"""
SELECT *, regexp_extract_all(line, '[^ \t]+') AS f,
       f[4] || ' ' || f[5] AS stamp,
       CASE WHEN regexp_full_match(stamp, '\[\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d\d[0-5]\d\]')
                 AND stamp[24:27] <= '1800' AND stamp[9:12] <> '0000'
            THEN try_strptime(stamp[2:21], '%d/%b/%Y:%H:%M:%S') - to_minutes(
                     if(stamp[23] = '-', -1, 1)
                     * (try_cast(stamp[24:25] AS INT) * 60 + try_cast(stamp[26:27] AS INT)))
       END AS utc_time
FROM access_log
"""
_FIELDS = """
coalesce(f[1], '') AS ip, coalesce(substr(f[6], 2), '') AS method, coalesce(f[7], '') AS url
"""


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "access_log")


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log.log_fields(
        read_table(spark, data_dir, "access_log").select("line")
    )


def access_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log files into IP, method and URL columns."""
    files = stage_lines(
        Workspace(spark, "log-fields"), "logs", _read_log(spark, data_dir)
    )
    return logs.read_access_logs(spark, files)


ACCESS_LOG_FIELDS_SQL = f"SELECT line, {_FIELDS} FROM ({SPLIT_LINES})"


def access_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log files in order, returning each line's number, IP, method and URL."""
    lines = read_table(spark, data_dir, "access_log").orderBy("line_id")
    with Workspace(spark, "log-scan") as workspace:
        numbered_lines = read_numbered_lines(
            spark, stage_lines(workspace, "logs", lines)
        )
    fields = access_log.log_fields(numbered_lines)
    return fields.select(F.col("line_id").alias("line_no"), "ip", "method", "url")


ACCESS_LOG_SCAN_SQL = f"""
SELECT row_number() OVER (ORDER BY line_id) AS line_no, {_FIELDS} FROM ({SPLIT_LINES})
"""


def log_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log lines."""
    return access_log.log_request_count(read_table(spark, data_dir, "access_log"))


LOG_REQUEST_COUNT_SQL = "SELECT count(*) AS total_requests FROM access_log"


def log_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct IPs in the log."""
    return access_log.log_unique_ips(_fields(spark, data_dir))


LOG_UNIQUE_IPS_SQL = (
    f"SELECT count(DISTINCT ip) AS unique_ips FROM ({ACCESS_LOG_FIELDS_SQL})"
)


def log_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per HTTP method."""
    return access_log.log_method_counts(_fields(spark, data_dir))


LOG_METHOD_COUNTS_SQL = f"""
SELECT method, count(*) AS requests FROM ({ACCESS_LOG_FIELDS_SQL}) GROUP BY ALL
"""


def log_top_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested URL in the log."""
    return access_log.log_top_url(_fields(spark, data_dir))


LOG_TOP_URL_SQL = f"""
SELECT url, count(*) AS requests FROM ({ACCESS_LOG_FIELDS_SQL})
GROUP BY ALL ORDER BY requests DESC, url DESC LIMIT 1
"""


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log report on text files and return its numbered lines."""
    workspace = Workspace(spark, "log-report")
    files = stage_lines(workspace, "logs", _read_log(spark, data_dir))
    return logs.log_report(spark, files, workspace.path("report.txt"))


ACCESS_LOG_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY place, method)::INT AS line_no, line
FROM (
    FROM (VALUES (1, '', 'Отчет о логе веб-сервера'), (2, '', repeat('=', 24)), (5, '', ''),
                 (6, '', 'Количество запросов по методам:'), (8, '', ''),
                 (9, '', 'Самый популярный URL:')) fixed(place, method, line)
    UNION ALL SELECT 3, '', 'Общее количество запросов: ' || total_requests
              FROM ({LOG_REQUEST_COUNT_SQL})
    UNION ALL SELECT 4, '', 'Количество уникальных IP-адресов: ' || unique_ips
              FROM ({LOG_UNIQUE_IPS_SQL})
    UNION ALL SELECT 7, method, method || ' ' || requests FROM ({LOG_METHOD_COUNTS_SQL})
    UNION ALL SELECT 10, '', requests || ' ' || url FROM ({LOG_TOP_URL_SQL})
)
"""


def log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the log report lines directly from the table, without staging files."""
    return access_log.log_report(_fields(spark, data_dir))


LOG_REPORT_SQL = f"{ACCESS_LOG_REPORT_SQL} ORDER BY line_no"


def access_log_to_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log to a traffic table and return the union of valid and quarantined rows."""
    outputs = logs.convert_logs_to_traffic(
        _read_log(spark, data_dir), Workspace(spark, "log-to-traffic").root
    )
    valid = outputs["traffic"].select(
        "line_id", F.lit(True).alias("is_valid"), *schemas.TRAFFIC
    )
    invalid = outputs["quarantine"].select("line_id", F.lit(False).alias("is_valid"))
    return valid.unionByName(invalid, allowMissingColumns=True)


ACCESS_LOG_TO_TRAFFIC_SQL = f"""
SELECT line_id, ts IS NOT NULL AS is_valid, ip, ts, method, url, response_code, response_size
FROM access_log LEFT JOIN (
    SELECT line_id, f[1] AS ip, utc_time AS ts, substr(f[6], 2) AS method, f[7] AS url,
           try_cast(f[9] AS INT) AS response_code, try_cast(f[10] AS BIGINT) AS response_size
    FROM ({SPLIT_LINES})
    WHERE utc_time IS NOT NULL AND regexp_full_match(f[6], '"[A-Za-z]+') AND f[8] LIKE 'HTTP/%"'
      AND regexp_full_match(f[9], '[0-9]{{3}}') AND regexp_full_match(f[10], '-|[0-9]{{1,18}}')
) USING (line_id)
"""


def access_log_masked_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the logs with IPs and logins masked, and return the masked lines."""
    codebook = lookups.codebook(spark, data_dir)
    output_dir = Workspace(spark, "masked-logs").root
    masked = logs.mask_logs(_read_log(spark, data_dir), codebook, output_dir)
    return masked["lines"].select("line_id", "masked_line")


ACCESS_LOG_MASKED_COPY_SQL = rf"""
SELECT line_id,
       p.indent || if(p.ip = '-', '-', {lookups.substitute_sql("lower(p.ip)")}) || p.middle
                || if(p.login = '-', '-', {lookups.substitute_sql("lower(p.login)")}) || p.rest
           AS masked_line
FROM (
    SELECT line_id, regexp_extract(line, '^([ \t]*)([^ \t]*)([ \t]*[^ \t]*[ \t]*)([^ \t]*)(.*)$',
                                   ['indent', 'ip', 'middle', 'login', 'rest']) AS p
    FROM access_log
), {lookups.mapping_sql("codebook")}
"""


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that appear in at least 0.5% of log lines, with approximate counts."""
    return sketches.approx_frequent_urls(_fields(spark, data_dir))
