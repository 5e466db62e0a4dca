"""Harmonic regression of the annual temperature cycle for each station."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import snap_to_zero
from tallymill.operators.joins import HotKeys
from tallymill.operators.weather import usable_temperatures
from tallymill.runtime.workspace import materialize

RADIANS_PER_DAY = 2 * math.pi / 365.25
_ALL_MONTHS_MASK = (1 << 12) - 1
_WEIGHTS = ["intercept", "sin_weight", "cos_weight"]


def fit_seasonal_curves(
    readings: DataFrame, outlier_rmses: float = 4.0, outlier_degrees: float = 1.0
) -> DataFrame:
    """Fit ``intercept + sin_weight·sin(wt) + cos_weight·cos(wt)`` by least squares per station.

    Only stations with readings in all twelve months are fitted. A reading is an outlier if its
    absolute residual exceeds both thresholds. The fit needs only means and covariances, which
    support partial aggregation, so no task has to hold all of a station's readings.
    """
    angle = F.unix_date("obs_date") * RADIANS_PER_DAY
    points = usable_temperatures(readings).withColumns(
        {"sin": F.sin(angle), "cos": F.cos(angle)}
    )
    curves = materialize(_fit_least_squares(points))
    hot_keys = HotKeys.from_counts(curves, "station_id", "readings")
    residual = F.expr(
        "abs(temperature - intercept - sin_weight * sin - cos_weight * cos)"
    )

    # Compute RMSE from the residuals: deriving it from the moments loses small values to rounding.
    by_station = hot_keys.join(points, curves).groupBy(*curves.columns)
    fitted = by_station.agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    is_outlier = (residual > outlier_rmses * F.col("rmse")) & (
        residual > outlier_degrees
    )
    return (
        hot_keys.join(points, fitted)
        .groupBy(*fitted.columns)
        .agg(F.count_if(is_outlier).alias("outliers"))
        .withColumns({name: snap_to_zero(F.col(name)) for name in [*_WEIGHTS, "rmse"]})
    )


def _fit_least_squares(points: DataFrame) -> DataFrame:
    """Solve the centred normal equations, two per station, by Cramer's rule."""
    moments = points.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.bit_or(F.expr("shiftleft(1, month(obs_date) - 1)")).alias("months"),
        F.avg("temperature").alias("mean_t"),
        F.avg("sin").alias("mean_s"),
        F.avg("cos").alias("mean_c"),
        F.var_pop("sin").alias("ss"),
        F.var_pop("cos").alias("cc"),
        F.covar_pop("sin", "cos").alias("sc"),
        F.covar_pop("sin", "temperature").alias("st"),
        F.covar_pop("cos", "temperature").alias("ct"),
    )
    return (
        moments.filter(F.col("months") == _ALL_MONTHS_MASK)
        .withColumn("sin_weight", F.expr("(st * cc - ct * sc) / (ss * cc - sc * sc)"))
        .withColumn("cos_weight", F.expr("(ct * ss - st * sc) / (ss * cc - sc * sc)"))
        .withColumn(
            "intercept", F.expr("mean_t - sin_weight * mean_s - cos_weight * mean_c")
        )
        .select("station_id", "readings", *_WEIGHTS)
    )
