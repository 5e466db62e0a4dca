"""Streaming job for daily files of weather readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.numbers import is_finite
from tallymill.runtime import filesystem
from tallymill.schemas import WEATHER, with_file_date
from tallymill.sources.stored_table import LoadId, StoredTable
from tallymill.streaming.arrivals import LandingZone

ALERTS_SCHEMA = {
    "station_id": "bigint",
    "file_date": "date",
    "temperature": "double",
    "previous_record": "double",
}


def follow_temperature_records(landing: LandingZone, output: str) -> StreamingQuery:
    """Maintain one row in ``alerts`` per station and file date that set a record high temperature.

    A day's readings may span several batches, and days may arrive out of order. New readings can
    only raise a day's maximum, so days without an alert need no state beyond the alerts table.
    New days are appended. Only a batch with data for an earlier day rewrites the monthly
    partitions from that day onward.
    """
    month_partition = F.trunc("file_date", "month")
    alerts_table = StoredTable(
        landing.spark, filesystem.join(output, "alerts"), ALERTS_SCHEMA, month_partition
    )
    station_window = Window.partitionBy("station_id").orderBy("file_date")
    previous_max = F.max("temperature").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        existing_alerts = alerts_table.read()
        is_affected = F.col("file_date") >= batch_df.agg(F.min("file_date")).first()[0]
        partitions = alerts_table.periods_of(existing_alerts.filter(is_affected))
        record_highs = (
            batch_df.unionByName(existing_alerts.select(*batch_df.columns))
            .groupBy("station_id", "file_date")
            .agg(F.max("temperature").alias("temperature"))
            .withColumn("previous_record", previous_max)
            .filter("previous_record IS NULL OR temperature > previous_record")
        )
        alerts_table.replace(
            record_highs.filter(is_affected | alerts_table.in_periods(partitions)),
            partitions,
            load_id,
        )

    readings = landing.read(with_file_date(WEATHER)).select(
        "station_id", "file_date", "temperature"
    )
    valid_df = readings.dropna().filter(is_finite(F.col("temperature")))
    return landing.for_each_batch(valid_df, process_batch, output)
