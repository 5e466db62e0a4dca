"""Upsert jobs that keep one current row per key despite late, duplicate or out-of-order deliveries.

Each job stores its table in ``<folder>/current`` and rejected rows in ``<folder>/quarantine``. The
quarantine is committed first, so a run that fails at any point can safely be retried.

A delivery's ids are spread across the whole table, so merges by id only append the delivery's own
pre-aggregated rows. The caller can consolidate them later with ``StoredTable.compact``.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.constraints import SCORES
from tallymill.operators.exports import LATEST_USERS, user_versions
from tallymill.operators.totals import Reducer
from tallymill.operators.traffic import client_totals
from tallymill.operators.weather import current_readings
from tallymill.runtime import filesystem
from tallymill.sources.stored_table import StagedWrite, LoadId, StoredTable

CURRENT_SCORES_SCHEMA = {
    **SCORES.schema,
    "last_insert_no": "bigint",
    "versions": "bigint",
}
CURRENT_USERS_SCHEMA = {
    **schemas.RAW_USERS,
    "id": "bigint",
    "first_export": "date",
    "last_export": "date",
    "record_id": "bigint",
}
CLIENT_TOTALS_SCHEMA = {
    "ip": "string",
    "requests": "bigint",
    "not_found": "bigint",
    "total_bytes": "bigint",
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
}

_LATEST_SCORES_REDUCER = Reducer(
    ["id"], sums=["versions"], version=["last_insert_no", "name", "score"]
)
_CLIENT_TOTALS_REDUCER = Reducer(
    ["ip"],
    ["requests", "not_found", "total_bytes"],
    earliest=["first_seen"],
    latest=["last_seen"],
)


def merge_scores(inserts: DataFrame, folder: str, load_id: LoadId) -> DataFrame:
    """Upsert scores, keeping the valid row with the highest ``insert_no`` for each id."""
    spark = inserts.sparkSession
    table = StoredTable(
        spark,
        _current_table_path(folder),
        CURRENT_SCORES_SCHEMA,
        reducer=_LATEST_SCORES_REDUCER,
    )
    quarantine = StoredTable(
        spark, filesystem.join(folder, "quarantine"), SCORES.quarantine_schema
    )
    validated = SCORES.inserts_from(inserts).withColumn("outcome", SCORES.rejection())
    quarantine.set_aside(validated.filter(F.isnotnull("outcome")), load_id)
    updates = validated.filter(F.isnull("outcome")).select(
        *SCORES.values(),
        F.col("insert_no").alias("last_insert_no"),
        F.lit(1).alias("versions"),
    )
    table.append(updates, load_id)
    return table.read()


def merge_users(records: DataFrame, folder: str) -> DataFrame:
    """Upsert each user's record from the latest plaintext export. The merge is idempotent."""
    table = StoredTable(
        records.sparkSession,
        _current_table_path(folder),
        CURRENT_USERS_SCHEMA,
        reducer=LATEST_USERS,
    )
    table.append(user_versions(records))
    return table.read().drop("record_id")


def merge_clients(traffic: DataFrame, folder: str) -> DataFrame:
    """Add unprocessed deliveries, one per ``file_date``, to the per-IP totals.

    The processed dates are committed together with the totals. A redelivered date is not read,
    and a run that failed before its commit can be retried with the same input.
    """
    table = _open_client_table(traffic, folder)
    if staged_write := stage_client_totals(traffic, folder):
        table.commit(staged_write)
    return table.read()


def stage_client_totals(traffic: DataFrame, folder: str) -> StagedWrite | None:
    """Stage the totals of new deliveries, if any, for ``merge_clients`` to commit."""
    table = _open_client_table(traffic, folder)
    new_traffic = traffic.filter(
        file_date_not_in(list(map(date.fromisoformat, table.load_names())))
    )
    days = [
        row.file_date for row in new_traffic.select("file_date").distinct().collect()
    ]
    if None in days:
        raise ValueError("every delivered row needs a file_date")
    load_ids = [LoadId(day.isoformat()) for day in days]
    return table.draft(client_totals(new_traffic), (), *load_ids) if load_ids else None


def merge_weather(readings: DataFrame, folder: str, load_id: LoadId) -> DataFrame:
    """Upsert the latest reading per station and day, rewriting only the affected month partitions.

    The merge is idempotent, so replayed readings are not filtered out. ``load_id`` only prevents a
    replay from being quarantined again.
    """
    spark = readings.sparkSession
    schema = schemas.with_file_date(schemas.WEATHER)
    table = StoredTable(
        spark, _current_table_path(folder), schema, F.trunc("obs_date", "month")
    )
    quarantine = StoredTable(spark, filesystem.join(folder, "quarantine"), schema)
    has_merge_key = F.isnotnull("station_id") & F.isnotnull("obs_date")
    quarantine.set_aside(readings.filter(~has_merge_key), load_id)
    table.merge(readings.filter(has_merge_key), current_readings)
    return table.read()


def file_date_not_in(days: Collection[date]) -> Column:
    """Build a filter excluding ``days`` from ``file_date``, as ranges that allow data skipping."""
    excluded_days = set(days)
    one_day = timedelta(days=1)
    range_starts = sorted(
        day for day in excluded_days if day - one_day not in excluded_days
    )
    range_ends = sorted(
        day for day in excluded_days if day + one_day not in excluded_days
    )
    predicates = [
        f"(file_date < DATE '{start}' OR file_date > DATE '{end}')"
        for start, end in zip(range_starts, range_ends, strict=True)
    ]
    return F.isnull("file_date") | F.expr(" AND ".join(predicates) or "true")


def _open_client_table(traffic: DataFrame, folder: str) -> StoredTable:
    spark = traffic.sparkSession
    return StoredTable(
        spark,
        _current_table_path(folder),
        CLIENT_TOTALS_SCHEMA,
        reducer=_CLIENT_TOTALS_REDUCER,
    )


def _current_table_path(folder: str) -> str:
    return filesystem.join(folder, "current")
