"""Ingest a delivery of CSV files, handling header drift and invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.schemas import create_local_df
from tallymill.sources.csv_checks import REJECTED, STORED, ValidatedCsv, ExpectedSchema
from tallymill.sources.editions import Edition

MAX_REJECTED_SHARE = 0.01

_FILES_SCHEMA = "path string, records bigint, missing array<string>, ignored array<string>, fault string"


class DeliveryRejectedError(ValueError):
    """Raised when a delivery fails its data quality checks and is not published."""


def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    expected_schema: ExpectedSchema,
    output: str,
    max_rejected_share: float = MAX_REJECTED_SHARE,
    max_unread_files: int = 0,
) -> Edition:
    """Publish CSV files as the ``records`` and ``files`` tables, and reconcile the record counts.

    ``records`` is ``ValidatedCsv.records`` partitioned by ``outcome``. ``files`` has each
    ``FileValidationResult`` with its ``stored`` and ``rejected`` record counts. Files are scanned
    for structure in one pass and parsed in a second, and large files are split across tasks.

    Raises ``DeliveryRejectedError`` if either limit is exceeded. Both tables are then left for
    inspection, but the previous edition stays current.
    """
    delivery = ValidatedCsv(spark, csv_path, expected_schema)
    with Edition(spark, output) as edition:
        records = edition.write(
            "records", delivery.records(), "outcome", rebalance=False
        )
        files = edition.write("files", _count_outcomes_by_file(delivery, records))
        mismatch_count = F.count_if(
            F.expr(f"fault IS NULL AND {STORED} + {REJECTED} != records")
        )
        stored_count, rejected_count, changed_file_count = files.agg(
            sum_or_zero(STORED), sum_or_zero(REJECTED), mismatch_count
        ).first()
        unreadable_file_count = sum(bool(file.fault) for file in delivery.files)
        if changed_file_count:
            raise DeliveryRejectedError(
                f"{changed_file_count} files changed meanwhile; see {edition.path('files')}"
            )
        if unreadable_file_count > max_unread_files:
            raise DeliveryRejectedError(
                f"{unreadable_file_count} files cannot be read; see {edition.path('files')}"
            )
        if rejected_count > max_rejected_share * (stored_count + rejected_count):
            summary = f"{rejected_count} of {stored_count + rejected_count} records"
            raise DeliveryRejectedError(
                f"{summary} were rejected; see {edition.path('records')}"
            )
    return edition


def _count_outcomes_by_file(delivery: ValidatedCsv, records: DataFrame) -> DataFrame:
    outcomes = [STORED, REJECTED]
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    files = create_local_df(records.sparkSession, delivery.files, _FILES_SCHEMA)
    return files.join(records.groupBy("path").agg(*counts), "path", "left").fillna(
        0, outcomes
    )
