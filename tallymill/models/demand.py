"""Product demand models: price elasticity and a four-week revenue forecast."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import snap_to_zero
from tallymill.operators.sales import MONEY, revenue
from tallymill.runtime.workspace import materialize

PERIOD_DAYS = 28
BACKTEST_PERIODS = 3
# Grid search candidates for the per-period decay factor and the global scale factor.
DECAYS = (0.85, 0.95, 0.7, 0.5, 0.25)
SCALES = (1.0, 0.95, 1.05, 0.9, 1.1, 0.8, 1.2, 0.6, 1.4)


def price_elasticity(sales: DataFrame, min_observations: int = 10) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product.

    Returns, free items and products with only one distinct price are excluded.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    return (
        sales.filter("product_name IS NOT NULL AND quantity > 0 AND price > 0")
        .groupBy("product_name")
        .agg(
            F.count("*").alias("observations"),
            snap_to_zero(F.regr_slope(log_quantity, log_price)).alias("elasticity"),
            snap_to_zero(F.regr_intercept(log_quantity, log_price)).alias("intercept"),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
        .filter(F.col("price_varies") & (F.col("observations") >= min_observations))
        .drop("price_varies")
    )


def revenue_forecast(sales: DataFrame, hold_out: bool = True) -> DataFrame:
    """Return each product's four-week ``forecast``, ``actual`` revenue and naive ``baseline``.

    With ``hold_out``, the target period is the latest four weeks, which are excluded from
    training. Otherwise it is the four weeks after the last sale, and ``actual`` is 0. The
    baseline is the revenue of the preceding four weeks.

    The forecast is the product's exponentially weighted mean revenue per period, times a scale
    factor. Decay and scale are chosen to minimize the backtest error on the preceding periods.
    """
    valid = sales.dropna(subset=["product_name", "sale_date"])
    (max_date,) = valid.agg(F.max("sale_date")).first()
    # Period 0 is the forecast target; higher numbers are older periods.
    period = F.floor(F.datediff(F.lit(max_date), "sale_date") / PERIOD_DAYS) + int(
        not hold_out
    )
    periods = valid.groupBy("product_name", period.alias("period")).agg(
        revenue().alias("revenue")
    )
    # The map stays small: thirteen entries per product per year, regardless of sales volume.
    history = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("period", "revenue")))
    )
    histories = materialize(
        periods.groupBy("product_name")
        .agg(F.max("period").alias("oldest"), history.alias("by_period"))
        .filter(F.col("oldest") > 0)
    )
    decay, scale = _tune_parameters(histories)
    return histories.select(
        "product_name",
        _revenue_in(F.lit(0)).alias("actual"),
        _revenue_in(F.lit(1)).alias("baseline"),
        (scale * _smoothed_level_before(F.lit(0), F.lit(decay))).alias("forecast"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    actual = F.col("actual")
    return forecasts.agg(
        F.count("*").alias("products"),
        F.sum(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline") - actual)).cast("double").alias("baseline_error"),
    )


def _tune_parameters(histories: DataFrame) -> tuple[float, float]:
    """Return the decay and scale with the lowest backtest error; earlier candidates win ties."""
    target = F.col("target")
    backtests = (
        histories.withColumn(
            "target", F.explode(F.sequence(F.lit(1), F.lit(BACKTEST_PERIODS)))
        )
        .filter(F.col("oldest") > target)
        .withColumn("decay", F.explode(F.lit(list(DECAYS))))
        .select(
            "decay",
            _smoothed_level_before(target, F.col("decay")).alias("level"),
            _revenue_in(target).alias("truth"),
        )
    )
    losses = [
        F.sum(F.abs(scale * F.col("level") - F.col("truth")).cast(MONEY))
        for scale in SCALES
    ]
    loss_grid = dict(backtests.groupBy("decay").agg(F.array(*losses)).collect())
    if not loss_grid:
        return DECAYS[0], SCALES[0]
    return min(
        product(DECAYS, SCALES),
        key=lambda pair: loss_grid[pair[0]][SCALES.index(pair[1])],
    )


def _revenue_in(period: Column) -> Column:
    return F.coalesce(
        F.try_element_at("by_period", period.cast("bigint")), F.lit(0)
    ).cast(MONEY)


def _smoothed_level_before(period: Column, decay: Column) -> Column:
    """Return the weighted mean revenue from the product's first period to ``period``, exclusive."""

    def add_weighted_revenue(acc: Column, entry: Column) -> Column:
        age = entry["key"] - period - 1
        return acc + F.when(age >= 0, entry["value"] * F.pow(decay, age)).otherwise(0.0)

    total_weight = (1 - F.pow(decay, F.col("oldest") - period)) / (1 - decay)
    return (
        F.aggregate(F.map_entries("by_period"), F.lit(0.0), add_weighted_revenue)
        / total_weight
    )
