"""Queries on ``weather_readings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import merges, reports
from tallymill.models.climates import climate_clusters
from tallymill.models.seasons import fit_seasonal_curves
from tallymill.operators import weather
from tallymill.operators.inspection import union_tables
from tallymill.plans.settings import LAST_YEAR
from tallymill.plans.staging import split_into_ranges, stage_csv
from tallymill.runtime.workspace import Workspace
from tallymill.schemas import conform_to_schema
from tallymill.sources.stored_table import LoadId
from tallymill.sources.tables import read_table

_REPORT = {
    "section": "string",
    "slot": "int",
    "station_id": "bigint",
    "obs_date": "date",
    "amount": "double",
}
_USABLE = """
SELECT station_id, obs_date, temperature FROM weather_readings
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND isfinite(temperature)
"""


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")


def _snap_to_zero_sql(value: str) -> str:
    return f"if(abs({value}) < 1e-9, 0, {value})"


def weather_hottest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five readings with the highest temperatures."""
    return weather.weather_hottest(_read_weather(spark, data_dir))


WEATHER_HOTTEST_SQL = """
SELECT row_number() OVER (ORDER BY temperature DESC, obs_date NULLS LAST)::INT AS slot,
       obs_date, temperature
FROM weather_readings WHERE isfinite(temperature) ORDER BY slot LIMIT 5
"""


def weather_wettest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the highest total precipitation in 2023."""
    return weather.weather_wettest_station(_read_weather(spark, data_dir), *LAST_YEAR)


WEATHER_WETTEST_STATION_SQL = """
SELECT station_id, sum(precipitation) AS total_precipitation
FROM weather_readings WHERE year(obs_date) = 2023 AND isfinite(precipitation)
GROUP BY station_id ORDER BY round(sum(precipitation), 6) DESC, station_id NULLS LAST LIMIT 1
"""


def weather_monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per calendar month."""
    return weather.weather_monthly_avg(_read_weather(spark, data_dir))


WEATHER_MONTHLY_AVG_SQL = """
SELECT month(obs_date)::INT AS month,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
FROM weather_readings GROUP BY ALL ORDER BY month NULLS LAST
"""


def weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather report on CSV files and union its sections into one DataFrame."""
    workspace = Workspace(spark, "weather-report")
    csv_files = stage_csv(workspace, data_dir, "weather_readings")
    report = reports.weather_report(
        spark, csv_files, workspace.path("report"), *LAST_YEAR
    )
    sections = {
        "rows": report["rows"].toDF("amount").withColumn("slot", F.lit(1)),
        "hottest": report["hottest"].toDF("slot", "obs_date", "amount"),
        "wettest": report["wettest"]
        .toDF("station_id", "amount")
        .withColumn("slot", F.lit(1)),
        "month": report["months"].toDF("slot", "amount"),
    }
    return conform_to_schema(union_tables(sections, "section"), _REPORT)


WEATHER_REPORT_SQL = f"""
SELECT 'rows' AS section, 1 AS slot, NULL::BIGINT AS station_id, NULL::DATE AS obs_date,
       count(*)::DOUBLE AS amount
FROM weather_readings
UNION ALL SELECT 'hottest', slot, NULL, obs_date, temperature FROM ({WEATHER_HOTTEST_SQL})
UNION ALL SELECT 'wettest', 1, station_id, NULL, total_precipitation
          FROM ({WEATHER_WETTEST_STATION_SQL})
UNION ALL SELECT 'month', month, NULL, NULL, avg_temperature FROM ({WEATHER_MONTHLY_AVG_SQL})
"""


def weather_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files in three batches, replay the first batch, and return the table."""
    table_dir = Workspace(spark, "weather-merge").root
    batches = split_into_ranges(_read_weather(spark, data_dir), "file_date", 3)
    for batch_index in (0, 1, 2, 0):
        merged_df = merges.merge_weather(
            batches[batch_index], table_dir, LoadId(f"delivery-{batch_index}")
        )
    return merged_df


WEATHER_CORRECTIONS_UPSERT_SQL = """
FROM (
    SELECT station_id, obs_date, if(isfinite(temperature), temperature, NULL) AS temperature,
           if(isfinite(precipitation), precipitation, NULL) AS precipitation, file_date
    FROM weather_readings WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date
    ORDER BY file_date DESC, temperature DESC NULLS LAST, precipitation DESC NULLS LAST) = 1
"""


def weather_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly mean temperature with its calendar-month baseline."""
    return weather.monthly_anomalies(_read_weather(spark, data_dir))


WEATHER_MONTHLY_ANOMALIES_SQL = f"""
SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS readings,
       {_snap_to_zero_sql("avg(temperature)")} AS mean_temperature,
       {_snap_to_zero_sql("any_value(pooled)")} AS norm,
       {_snap_to_zero_sql("avg(temperature) - any_value(pooled)")} AS anomaly
FROM (
    SELECT *, avg(temperature) OVER (PARTITION BY station_id, month(obs_date)) AS pooled
    FROM ({_USABLE})
) GROUP BY station_id, month_start
"""


def weather_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's streaks of three or more consecutive days reaching 30 degrees."""
    return weather.heat_waves(_read_weather(spark, data_dir))


WEATHER_HEAT_WAVES_SQL = f"""
SELECT station_id, min(obs_date) AS first_day, max(obs_date) AS last_day,
       count(DISTINCT obs_date)::INT AS hot_days, max(temperature) AS peak_temperature
FROM (
    SELECT *, obs_date - dense_rank() OVER (PARTITION BY station_id ORDER BY obs_date)::INT AS wave
    FROM ({_USABLE}) WHERE temperature >= 30
) GROUP BY station_id, wave HAVING hot_days >= 3
"""


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each station's daily temperature series by linear interpolation."""
    return weather.fill_gaps(_read_weather(spark, data_dir))


WEATHER_GAP_FILL_SQL = f"""
WITH observed AS (
    SELECT station_id, obs_date, avg(temperature) AS mean FROM ({_USABLE}) GROUP BY ALL
), calendar AS (
    SELECT station_id,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS day
    FROM observed GROUP BY station_id
), filled AS (
    SELECT c.station_id, day, day <> a.obs_date AS is_filled,
           a.mean + (b.mean - a.mean) * (day - a.obs_date) / greatest(b.obs_date - a.obs_date, 1)
               AS estimate
    FROM calendar c
    ASOF JOIN observed a ON a.station_id = c.station_id AND day >= a.obs_date
    ASOF JOIN observed b ON b.station_id = c.station_id AND day <= b.obs_date
)
SELECT station_id, day AS obs_date, {_snap_to_zero_sql("estimate")} AS temperature, is_filled FROM filled
"""


def weather_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve per station and count the outlier readings."""
    return fit_seasonal_curves(_read_weather(spark, data_dir))


def weather_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations into four climate clusters."""
    return climate_clusters(_read_weather(spark, data_dir))
