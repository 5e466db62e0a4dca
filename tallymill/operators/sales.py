"""Revenue from ``sales(product_name, quantity, price, sale_date)``.

Money stays decimal, so sums are exact and do not depend on the order of rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.ranking import running_sums, top_per_group
from tallymill.runtime.workspace import materialize

MONEY = "decimal(38,2)"


def line_total() -> Column:
    """Return quantity times price, which is negative for returns and null if either is null."""
    return (F.col("quantity") * F.col("price")).cast(MONEY)


def revenue(condition: Column | None = None) -> Column:
    """Sum the non-null line totals, optionally filtered by ``condition``; 0 if there are none."""
    total = line_total() if condition is None else F.when(condition, line_total())
    return sum_or_zero(total).cast(MONEY)


def sales_line_totals(sales: DataFrame) -> DataFrame:
    """Add each sale's line total as ``total``."""
    return sales.withColumn("total", line_total())


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Return revenue per non-null product name, including sales with no date."""
    return _revenue_by(sales, "product_name")


def sales_by_date(sales: DataFrame) -> DataFrame:
    """Return revenue for each day that has sales, sorted by date."""
    return _revenue_by(sales, "sale_date").orderBy("sale_date")


def revenue_totals(sales: DataFrame) -> DataFrame:
    """Compute ``sales_by_product`` and ``sales_by_date`` in one scan; each row has one key set."""
    keys = ["product_name", "sale_date"]
    totals_df = sales.groupingSets([[key] for key in keys], *keys).agg(
        revenue().alias("revenue")
    )
    return totals_df.dropna(how="all", subset=keys)


def sales_best_product_and_day(sales: DataFrame) -> DataFrame:
    """Return one row with the top product and, independently, the top day by revenue.

    Ties are broken by the smallest key. The result is empty if there are no sales.
    """
    return best_product_and_day(revenue_totals(sales))


def best_product_and_day(totals_df: DataFrame) -> DataFrame:
    """Compute ``sales_best_product_and_day`` from the output of ``revenue_totals``."""
    best_product, best_day = (
        F.min(F.when(F.isnotnull(key), F.struct(-F.col("revenue"), key, "revenue")))
        for key in ("product_name", "sale_date")
    )
    return totals_df.agg(
        best_product["product_name"].alias("best_product"),
        best_product["revenue"].alias("product_revenue"),
        best_day["sale_date"].alias("best_date"),
        best_day["revenue"].alias("date_revenue"),
    ).dropna(how="all")


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and cumulative revenue for every day from first to last sale."""
    dated_df = sales.dropna(subset=["sale_date"])
    daily_df = materialize(
        dated_df.groupBy("sale_date").agg(
            F.count("*").alias("sales_count"), revenue().alias("revenue")
        )
    )
    calendar_df = daily_df.agg(
        F.sequence(F.min("sale_date"), F.max("sale_date")).alias("days")
    ).select(F.explode("days").alias("sale_date"), F.lit(True).alias("in_series"))
    exploded_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    ).withColumn("sale_date", F.date_add("sale_date", "age"))
    is_same_day = F.col("age") == 0
    series_df = (
        exploded_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            sum_or_zero(F.when(is_same_day, F.col("sales_count"))).alias("sales_count"),
            sum_or_zero(F.when(is_same_day, F.col("revenue"))).alias("revenue"),
            sum_or_zero("revenue").alias("revenue_7d"),
            F.bool_or("in_series").alias("in_series"),
        )
        .filter("in_series")
        .drop("in_series")
    )
    cumulative_df = running_sums(
        series_df, ["sale_date"], {"revenue_to_date": F.col("revenue")}
    )
    return cumulative_df.select(*series_df.columns, "revenue_to_date")


def product_pareto(sales: DataFrame) -> DataFrame:
    """Rank all products by descending revenue, with their cumulative share of total revenue."""
    ranked_df = running_sums(
        sales_by_product(sales),
        [F.desc("revenue"), "product_name"],
        {"slot": F.lit(1), "running_revenue": F.col("revenue")},
    )
    running_share = F.try_divide(
        F.col("running_revenue").cast("double"),
        F.col("running_revenue_total").cast("double"),
    )
    return ranked_df.select(
        "product_name",
        "slot",
        "revenue",
        "running_revenue",
        running_share.alias("running_share"),
    )


def monthly_top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return each month's top ``k`` products, with their revenue in the previous calendar month."""
    monthly_df = (
        sales.dropna(subset=["product_name", "sale_date"])
        .groupBy("product_name", F.trunc("sale_date", "month").alias("month_start"))
        .agg(revenue().alias("revenue"))
    )
    product_window = Window.partitionBy("product_name").orderBy("month_start")
    sold_last_month = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    with_prior_df = monthly_df.withColumn(
        "prior_revenue", F.when(sold_last_month, F.lag("revenue").over(product_window))
    )
    top_products_df = top_per_group(
        with_prior_df, ["month_start"], [F.desc("revenue"), "product_name"], k
    )
    return top_products_df.select(
        "month_start", "slot", "product_name", "revenue", "prior_revenue"
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Return each product's price history as ``[valid_from, valid_until)`` intervals.

    A day's price is its most frequent price, with ties going to the highest. The window functions
    process one row per selling day, regardless of how many sales a product has.
    """
    daily_prices_df = (
        sales.dropna(subset=["product_name", "sale_date", "price"])
        .groupBy("product_name", "sale_date", "price")
        .count()
        .groupBy("product_name", "sale_date")
        .agg(F.max(F.struct("count", "price"))["price"].alias("price"))
    )
    product_window = Window.partitionBy("product_name").orderBy("sale_date")
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes_df = daily_prices_df.select(
        "*",
        F.row_number().over(product_window).alias("day_no"),
        F.count("*").over(full_window).alias("days"),
        F.lag("price").over(product_window).alias("price_before"),
    ).filter(~F.col("price").eqNullSafe(F.col("price_before")))
    next_day_no = F.coalesce(F.lead("day_no").over(product_window), F.col("days") + 1)
    return price_changes_df.select(
        "product_name",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(product_window).alias("valid_until"),
        "price",
        (next_day_no - F.col("day_no")).alias("selling_days"),
    )


def _revenue_by(sales: DataFrame, key: str) -> DataFrame:
    return (
        sales.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(revenue().alias("revenue"))
    )
