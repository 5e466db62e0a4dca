"""Jobs that process raw access logs and request tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.masking import Codebook
from tallymill.models import traffic_twin
from tallymill.operators import access_log
from tallymill.operators.synthetic import generate_web_logs
from tallymill.operators.traffic import request_date, traffic_to_date
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import Workspace
from tallymill.sources.csv_files import (
    ISO_TIMESTAMP_SECONDS_FORMAT,
    csv_scan,
    write_csv,
)
from tallymill.sources.editions import Edition, read_latest_table
from tallymill.sources.text_files import (
    read_lines,
    write_lines_by_file,
    write_text_file,
)


def read_access_logs(spark: SparkSession, logs_path: str) -> DataFrame:
    """Read raw logs as ``line``, ``ip``, ``method`` and ``url``, tolerating malformed lines."""
    return access_log.log_fields(read_lines(spark, logs_path))


def log_report(spark: SparkSession, logs_path: str, report_file: str) -> DataFrame:
    """Summarise raw access logs in one text file, overwriting any previous report."""
    report = access_log.log_report(read_access_logs(spark, logs_path))
    write_text_file(report, report_file)
    return report


def convert_logs_to_traffic(log_lines: DataFrame, output: str) -> Edition:
    """Write valid lines to ``traffic``, partitioned by UTC date, and the rest to ``quarantine``.

    ``log_lines`` has the columns ``line_id``, ``file_name`` and ``line``.
    """
    spark = log_lines.sparkSession
    rejected_line = F.when(~F.col("is_valid"), F.col("line"))
    with Workspace(spark, "parsed-log") as workspace, Edition(spark, output) as edition:
        parsed = workspace.store_new(
            access_log.parse_requests(log_lines).withColumn("line", rejected_line)
        )
        requests = parsed.filter("is_valid").select(
            "line_id", *schemas.TRAFFIC, request_date()
        )
        edition.write("traffic", requests, partition_by="request_date")
        edition.write(
            "quarantine", parsed.filter("NOT is_valid").select(*log_lines.columns)
        )
    return edition


def mask_logs(log_lines: DataFrame, codebook: Codebook, output: str) -> Edition:
    """Copy logs to text files under ``logs`` with their addresses and logins masked.

    ``log_lines`` has the columns ``line_id``, ``file_name`` and ``line``. The ``lines`` table
    contains the same masked lines with their ids.
    """
    with Edition(log_lines.sparkSession, output) as edition:
        masked = edition.write(
            "lines", access_log.mask_clients(log_lines, codebook).drop("line")
        )
        write_lines_by_file(
            masked.withColumnRenamed("masked_line", "line"), edition.path("logs")
        )
    return edition


def load_traffic(
    spark: SparkSession, traffic_csv: str, output: str, single_line: bool = False
) -> Edition:
    """Load CSV files of requests into the typed ``traffic`` table.

    With ``single_line``, each file is split across tasks, and a line break in a cell fails the job.
    """
    requests = csv_scan(spark, traffic_csv, schemas.TRAFFIC, single_line)
    with Edition(spark, output) as edition:
        edition.write("traffic", requests)
    return edition


def partition_traffic_by_day(traffic: DataFrame, output: str) -> Edition:
    """Write requests to the ``traffic`` table, partitioned by request date."""
    with Edition(traffic.sparkSession, output) as edition:
        dated_requests = traffic_to_date(traffic.select(*schemas.TRAFFIC))
        edition.write("traffic", dated_requests, partition_by="request_date")
    return edition


def generate_traffic(
    spark: SparkSession, num_rows: int, as_of: date, output: str, seed: int = 42
) -> Edition:
    """Write synthetic web requests as CSV files under ``traffic``, for the traffic report."""
    requests = generate_web_logs(spark, num_rows, as_of, seed)
    with Edition(spark, output) as edition:
        folder = write_csv(
            requests, edition.path("traffic"), ISO_TIMESTAMP_SECONDS_FORMAT
        )
    edition.tables["traffic"] = csv_scan(
        spark, filesystem.escape_glob(folder), schemas.TRAFFIC
    )
    return edition


def profile_traffic(traffic: DataFrame, output: str) -> Edition:
    """Write a profile of real traffic as aggregate counts, with no IPs, URLs or raw requests."""
    with Edition(traffic.sparkSession, output) as edition:
        edition.write_all(**traffic_twin.fit_profile(traffic))
    return edition


def synthesize_traffic(
    spark: SparkSession, profile_path: str, num_rows: int, output: str, seed: int = 42
) -> Edition:
    """Write synthetic requests as CSV files under ``traffic``, using only a stored profile."""
    tables = {
        name: read_latest_table(spark, profile_path, name)
        for name in traffic_twin.TABLES
    }
    requests = traffic_twin.generate_requests(tables, num_rows, seed)
    with Edition(spark, output) as edition:
        folder = write_csv(requests, edition.path("traffic"))
    edition.tables["traffic"] = csv_scan(
        spark, filesystem.escape_glob(folder), schemas.TRAFFIC
    )
    return edition


def compare_traffic(real: DataFrame, synthetic: DataFrame, output: str) -> Edition:
    """Write a ``fidelity`` table measuring how closely synthetic requests match the real ones."""
    with Edition(real.sparkSession, output) as edition:
        edition.write("fidelity", traffic_twin.fidelity(real, synthetic))
    return edition
