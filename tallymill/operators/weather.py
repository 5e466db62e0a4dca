"""Reports on ``readings(station_id, obs_date, temperature, precipitation)``.

NaN and infinite measurements count as missing. Windows run over one row per station and day or
month, so the calendar bounds them however many readings a station sends.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import finite_or_null, is_finite, snap_to_zero
from tallymill.operators.ranking import top, top_with_rank


def usable_temperatures(readings: DataFrame) -> DataFrame:
    """Filter to readings with a station, a date and a finite temperature."""
    keyed_readings = readings.dropna(subset=["station_id", "obs_date"])
    return keyed_readings.filter(is_finite(F.col("temperature"))).select(
        "station_id", "obs_date", "temperature"
    )


def weather_hottest(readings: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` hottest readings, ranked in ``slot``. A date may appear more than once."""
    valid_df = readings.filter(is_finite(F.col("temperature"))).select(
        "obs_date", "temperature"
    )
    return top_with_rank(
        valid_df, [F.desc("temperature"), F.asc_nulls_last("obs_date")], k
    )


def weather_wettest_station(
    readings: DataFrame, start: date, end: date, k: int = 1
) -> DataFrame:
    """Return the top ``k`` stations by total precipitation from ``start`` to ``end``, inclusive."""
    return wettest_stations(readings.filter(_is_valid_precipitation(start, end)), k)


def weather_monthly_avg(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature per calendar month across all years, sorted by month."""
    return monthly_means(readings.groupBy(_month()).agg(*_temperature_totals()))


def station_month_totals(readings: DataFrame, start: date, end: date) -> DataFrame:
    """Pre-aggregate for ``wettest_stations`` and ``monthly_means`` and count rows in one scan."""
    valid_precip = F.when(_is_valid_precipitation(start, end), F.col("precipitation"))
    return readings.groupBy("station_id", _month()).agg(
        F.count("*").alias("rows"),
        F.sum(valid_precip).alias("precipitation"),
        *_temperature_totals()
    )


def wettest_stations(df: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` stations by total ``precipitation``."""
    total = F.sum("precipitation").alias("total_precipitation")
    totals = df.dropna(subset=["precipitation"]).groupBy("station_id").agg(total)
    # Round so that floating-point summation order does not break ties between equal totals.
    sort_cols = [
        F.round("total_precipitation", 6).desc(),
        F.asc_nulls_last("station_id"),
    ]
    return top(totals, sort_cols, k)


def monthly_means(totals: DataFrame) -> DataFrame:
    """Compute sorted monthly means from partial sums (``degrees``) and counts (``temperatures``)."""
    mean = F.try_divide(F.sum("degrees"), F.sum("temperatures")).alias(
        "avg_temperature"
    )
    return totals.groupBy("month").agg(mean).orderBy(F.asc_nulls_last("month"))


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """Compare each station's monthly mean with its mean for that calendar month over all years."""
    monthly = (
        usable_temperatures(readings)
        .groupBy("station_id", F.trunc("obs_date", "month").alias("month_start"))
        .agg(F.count("*").alias("readings"), F.sum("temperature").alias("total"))
    )
    month_window = Window.partitionBy("station_id", F.month("month_start"))
    mean = F.col("total") / F.col("readings")
    baseline = F.sum("total").over(month_window) / F.sum("readings").over(month_window)
    return monthly.withColumn("norm", baseline).select(
        "station_id",
        "month_start",
        "readings",
        snap_to_zero(mean).alias("mean_temperature"),
        snap_to_zero(F.col("norm")).alias("norm"),
        snap_to_zero(mean - F.col("norm")).alias("anomaly"),
    )


def heat_waves(
    readings: DataFrame, threshold: float = 30.0, min_days: int = 3
) -> DataFrame:
    """Find each station's runs of consecutive days with a daily high of at least ``threshold``."""
    hot_days = (
        usable_temperatures(readings)
        .filter(F.col("temperature") >= threshold)
        .groupBy("station_id", "obs_date")
        .agg(F.max("temperature").alias("high"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_num = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    return (
        hot_days.withColumn("wave", F.unix_date("obs_date") - row_num)
        .groupBy("station_id", "wave")
        .agg(
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            F.count("*").cast("int").alias("hot_days"),
            F.max("high").alias("peak_temperature"),
        )
        .filter(F.col("hot_days") >= min_days)
        .drop("wave")
    )


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Compute daily mean temperatures per station, linearly interpolating missing days."""
    station_window = Window.partitionBy("station_id").orderBy("obs_date")
    days_to_next = F.datediff(F.lead("obs_date").over(station_window), "obs_date")
    intervals = (
        usable_temperatures(readings)
        .groupBy("station_id", "obs_date")
        .agg(F.avg("temperature").alias("observed"))
        .select(
            "*",
            F.coalesce(days_to_next, F.lit(1)).alias("days"),
            (F.lead("observed").over(station_window) - F.col("observed")).alias("rise"),
        )
    )
    step = F.col("step")
    delta = F.when(step > 0, F.col("rise") * step / F.col("days")).otherwise(0.0)
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    ).select(
        "station_id",
        F.date_add("obs_date", step).alias("obs_date"),
        snap_to_zero(F.col("observed") + delta).alias("temperature"),
        (step > 0).alias("is_filled"),
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate to one reading per station and day, keeping the latest ``file_date``.

    Ties are broken by highest temperature, then highest precipitation. The aggregation is a max,
    so partial results can be re-merged in any order.
    """
    version = F.struct(
        "file_date",
        finite_or_null(F.col("temperature")).alias("temperature"),
        finite_or_null(F.col("precipitation")).alias("precipitation"),
    )
    latest = readings.groupBy("station_id", "obs_date").agg(
        F.max(version).alias("latest")
    )
    return latest.select(
        "station_id",
        "obs_date",
        "latest.temperature",
        "latest.precipitation",
        "latest.file_date",
    )


def _month() -> Column:
    return F.month("obs_date").alias("month")


def _is_valid_precipitation(start: date, end: date) -> Column:
    return F.col("obs_date").cast("date").between(start, end) & is_finite(
        F.col("precipitation")
    )


def _temperature_totals() -> list[Column]:
    temperature = finite_or_null(F.col("temperature"))
    return [
        F.sum(temperature).alias("degrees"),
        F.count(temperature).alias("temperatures"),
    ]
