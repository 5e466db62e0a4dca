"""Streaming job for raw access-log files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions import log_lines
from tallymill.operators.access_log import with_fields_and_time
from tallymill.operators.totals import merge_totals
from tallymill.operators.traffic import NOT_FOUND
from tallymill.runtime import filesystem
from tallymill.sources.stored_table import LoadId, StoredTable
from tallymill.streaming.arrivals import LandingZone

WINDOW_COUNTS_SCHEMA = {
    "window_start": "timestamp_ntz",
    "method": "string",
    "requests": "bigint",
    "not_found": "bigint",
}


def follow_log_windows(
    landing: LandingZone,
    output: str,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Count requests and 404 responses per method and sliding UTC window in the ``windows`` table.

    Lines without a valid timestamp are quarantined in the ``untimed`` table.
    """
    spark = landing.spark
    month_partition = F.trunc(F.col("window_start").cast("date"), "month")
    windows_table = StoredTable(
        spark, filesystem.join(output, "windows"), WINDOW_COUNTS_SCHEMA, month_partition
    )
    quarantine_table = StoredTable(
        spark, filesystem.join(output, "untimed"), {"line": "string"}
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine_table.set_aside(batch_df.filter(F.isnull("ts")), load_id)
        counts = (
            batch_df.groupBy(F.window("ts", length, slide), "method")
            .agg(
                F.count("*").alias("requests"), F.count_if("missing").alias("not_found")
            )
            .withColumn("window_start", F.col("window.start"))
        )
        windows_table.merge(
            counts, lambda df: merge_totals(df, ["window_start", "method"]), load_id
        )

    text_source = replace(landing, file_format="text")
    fields = F.col("fields")
    requests = with_fields_and_time(text_source.read({"line": "string"})).select(
        F.when(F.isnull("utc_time"), F.col("line")).alias("line"),
        F.col("utc_time").alias("ts"),
        log_lines.extract_request_method(fields).alias("method"),
        (log_lines.get_field(fields, log_lines.STATUS) == str(NOT_FOUND)).alias(
            "missing"
        ),
    )
    return text_source.for_each_batch(requests, process_batch, output)
