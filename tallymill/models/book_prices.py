"""Estimate book prices from genre, publication date and author.

The model is multiplicative. On the log scale, features are fitted sequentially: each value's effect
is the mean residual left by the earlier features, shrunk towards zero when it has few books. Null
and unseen values have no effect, so every book gets an estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import HotKeys, skew_safe_join
from tallymill.operators.ranking import exact_medians
from tallymill.runtime.workspace import materialize

TEST_EVERY = 5
ERA_YEARS = 5
# Smoothing pseudo-count: each effect is averaged as if it had this many extra zero-residual books.
PRIOR_BOOKS = 1.0
# Log-scale residuals are clipped to this magnitude to limit the impact of free or mispriced books.
MAX_RESIDUAL = 1.5
# Decimal sums are independent of row order, so estimates are deterministic.
_EXACT_DECIMAL = "decimal(12,8)"


def estimate_prices(books: DataFrame) -> DataFrame:
    """Add ``subset_name`` and a ``predicted_price`` from a model fitted on the 'train' split only.

    Books without a price are labelled 'missing'; of the rest, every fifth ID is held out as 'test'.
    """
    subset = (
        F.when(F.isnull("price"), "missing")
        .when(F.col("book_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    target = F.when(
        F.col("subset_name") == "train", F.log1p(F.greatest("price", F.lit(0)))
    )
    labelled = books.withColumn("subset_name", subset)
    fitted = labelled.withColumns(
        {"target": target, "era": F.floor(F.year("publish_date") / ERA_YEARS)}
    )
    (global_mean,) = fitted.agg(F.avg(F.col("target").cast(_EXACT_DECIMAL))).first()
    fitted = fitted.withColumn("estimate", F.lit(float(global_mean or 0)))
    for feature in ("genre", "era", "author_id"):
        fitted = _add_effect(fitted, feature)
    predicted = F.greatest(F.expm1("estimate"), F.lit(0.0))
    return fitted.select(*labelled.columns, predicted.alias("predicted_price"))


def price_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the test-set mean absolute error of the model and of a baseline.

    The baseline is the median training price of the book's genre, falling back to the median of
    the whole training set.
    """
    # Null-safe join key: the prefix keeps null genres from colliding with any real genre.
    keyed = estimates.withColumn(
        "shelf", F.coalesce(F.concat(F.lit("="), "genre"), F.lit(""))
    )
    train, test = (
        keyed.filter(F.col("subset_name") == name) for name in ("train", "test")
    )
    (global_median,) = exact_medians(train, [], "price", "median").first()
    genre_medians = exact_medians(train, ["shelf"], "price", "median")

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(prediction - F.col("price")))

    return skew_safe_join(test, genre_medians, "shelf", "left").agg(
        F.count("*").alias("test_books"),
        mean_absolute_error(F.col("predicted_price")).alias("model_error"),
        mean_absolute_error(F.coalesce("median", F.lit(global_median))).alias(
            "baseline_error"
        ),
    )


def _add_effect(fitted: DataFrame, feature: str) -> DataFrame:
    residual = F.col("target") - F.col("estimate")
    clipped_residual = F.signum(residual) * F.least(
        F.abs(residual), F.lit(MAX_RESIDUAL)
    )
    effect = F.sum(clipped_residual.cast(_EXACT_DECIMAL)) / (
        F.count("target") + PRIOR_BOOKS
    )
    effects = materialize(
        fitted.groupBy(feature).agg(effect.alias("effect"), F.count("*").alias("books"))
    )
    hot_keys = HotKeys.from_counts(effects, feature, "books")
    joined = hot_keys.join(fitted, effects.drop("books"), "left")
    return joined.withColumn("estimate", F.expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )
