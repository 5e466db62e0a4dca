"""Streaming job for daily sales files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.sales import MONEY, revenue
from tallymill.operators.totals import merge_totals
from tallymill.runtime import filesystem
from tallymill.schemas import SALES, with_file_date
from tallymill.sources.stored_table import LoadId, StoredTable
from tallymill.streaming.arrivals import LandingZone

DAILY_REVENUE_SCHEMA = {
    "product_name": "string",
    "sale_date": "date",
    "sales_count": "bigint",
    "revenue": MONEY,
    "last_file_date": "date",
}
_MERGE_KEY = ["product_name", "sale_date"]


def follow_sales(landing: LandingZone, output: str) -> StreamingQuery:
    """Upsert ``revenue`` per product and day; rows with a null merge key go to ``quarantine``."""
    spark = landing.spark
    month_partition = F.trunc("sale_date", "month")
    revenue_table = StoredTable(
        spark, filesystem.join(output, "revenue"), DAILY_REVENUE_SCHEMA, month_partition
    )
    quarantine_table = StoredTable(
        spark, filesystem.join(output, "quarantine"), with_file_date(SALES)
    )
    has_merge_key = F.isnotnull("product_name") & F.isnotnull("sale_date")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine_table.set_aside(batch_df.filter(~has_merge_key), load_id)
        changes = (
            batch_df.filter(has_merge_key)
            .groupBy(*_MERGE_KEY)
            .agg(
                F.count("*").alias("sales_count"),
                revenue().alias("revenue"),
                F.max("file_date").alias("last_file_date"),
            )
        )
        revenue_table.merge(
            changes,
            lambda df: merge_totals(df, _MERGE_KEY, latest=["last_file_date"]),
            load_id,
        )

    return landing.for_each_batch(
        landing.read(with_file_date(SALES)), process_batch, output
    )
