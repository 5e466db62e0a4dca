"""Queries on ``product_sales``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.jobs import estimates, reports
from tallymill.models import demand
from tallymill.operators import sales
from tallymill.operators.inspection import union_tables
from tallymill.plans.staging import stage_csv
from tallymill.runtime.workspace import Workspace
from tallymill.sources.tables import read_table

REVENUE = "coalesce(sum(quantity::DECIMAL(19, 0) * price), 0)::DECIMAL(38, 2)"


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales").select(*schemas.SALES)


def sales_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its line total."""
    return sales.sales_line_totals(_read_sales(spark, data_dir))


SALES_LINE_TOTALS_SQL = """
SELECT product_name, quantity, price, sale_date,
       (quantity::DECIMAL(19, 0) * price)::DECIMAL(38, 2) AS total
FROM product_sales
"""


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product."""
    return sales.sales_by_product(_read_sales(spark, data_dir))


SALES_BY_PRODUCT_SQL = f"""
SELECT product_name, {REVENUE} AS revenue
FROM product_sales WHERE product_name IS NOT NULL GROUP BY ALL
"""


def sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day, sorted by date."""
    return sales.sales_by_date(_read_sales(spark, data_dir))


SALES_BY_DATE_SQL = f"""
SELECT sale_date, {REVENUE} AS revenue
FROM product_sales WHERE sale_date IS NOT NULL GROUP BY ALL ORDER BY sale_date
"""


def sales_best_product_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and the day with the highest revenue."""
    return sales.sales_best_product_and_day(_read_sales(spark, data_dir))


SALES_BEST_PRODUCT_AND_DAY_SQL = f"""
SELECT p.product_name AS best_product, p.revenue AS product_revenue,
       d.sale_date AS best_date, d.revenue AS date_revenue
FROM (FROM ({SALES_BY_PRODUCT_SQL}) ORDER BY revenue DESC, product_name LIMIT 1) p
POSITIONAL JOIN (FROM ({SALES_BY_DATE_SQL}) ORDER BY revenue DESC, sale_date LIMIT 1) d
"""


def sales_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales report on staged CSV files and return the union of its sections."""
    workspace = Workspace(spark, "sales-report")
    csv_dir = stage_csv(workspace, data_dir, "product_sales")
    report = reports.sales_report(spark, csv_dir, workspace.path("report"))

    def build_section(
        table: str, label_column: str, revenue_column: str = "revenue"
    ) -> DataFrame:
        columns = [
            F.col(label_column).cast("string").alias("label"),
            F.col(revenue_column).alias("revenue"),
        ]
        return report[table].select(*columns).dropna()

    sections = {
        "product": build_section("products", "product_name"),
        "date": build_section("dates", "sale_date"),
        "best_product": build_section("best", "best_product", "product_revenue"),
        "best_date": build_section("best", "best_date", "date_revenue"),
    }
    return union_tables(sections, "section")


SALES_REVENUE_REPORT_SQL = f"""
WITH products(label, revenue) AS ({SALES_BY_PRODUCT_SQL}),
     dates AS (SELECT sale_date::VARCHAR AS label, revenue FROM ({SALES_BY_DATE_SQL}))
SELECT 'product' AS section, * FROM products
UNION ALL SELECT 'date', * FROM dates
UNION ALL (SELECT 'best_product', * FROM products ORDER BY revenue DESC, label LIMIT 1)
UNION ALL (SELECT 'best_date', * FROM dates ORDER BY revenue DESC, label LIMIT 1)
"""


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling seven-day and cumulative totals."""
    return sales.daily_trend(_read_sales(spark, data_dir))


SALES_DAILY_TREND_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
    FROM product_sales
), daily AS (
    SELECT day, count(sale_date) AS sales_count, {REVENUE} AS revenue
    FROM calendar LEFT JOIN product_sales ON day = sale_date GROUP BY day
)
SELECT day AS sale_date, sales_count, revenue,
       sum(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY day) AS revenue_to_date
FROM daily
"""


def sales_product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute their cumulative share of the total."""
    return sales.product_pareto(_read_sales(spark, data_dir))


SALES_PRODUCT_PARETO_SQL = f"""
SELECT product_name, row_number() OVER ranking AS slot, revenue,
       sum(revenue) OVER ranking AS running_revenue,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share
FROM ({SALES_BY_PRODUCT_SQL}) WINDOW ranking AS (ORDER BY revenue DESC, product_name)
"""


def sales_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three products by revenue, with their prior-month revenue."""
    return sales.monthly_top_products(_read_sales(spark, data_dir))


SALES_MONTHLY_LEADERS_SQL = f"""
WITH monthly AS (
    SELECT product_name, date_trunc('month', sale_date)::DATE AS month_start, {REVENUE} AS revenue
    FROM product_sales WHERE product_name IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT m.month_start,
       row_number() OVER (PARTITION BY m.month_start ORDER BY m.revenue DESC, m.product_name)::INT
           AS slot,
       m.product_name, m.revenue, p.revenue AS prior_revenue
FROM monthly m LEFT JOIN monthly p
    ON p.product_name = m.product_name AND p.month_start = m.month_start - INTERVAL 1 MONTH
QUALIFY slot <= 3
"""


def sales_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as SCD Type 2 validity periods."""
    return sales.price_periods(_read_sales(spark, data_dir))


SALES_PRICE_PERIODS_SQL = """
WITH daily AS (
    SELECT product_name, sale_date, price FROM product_sales
    WHERE product_name IS NOT NULL AND sale_date IS NOT NULL AND price IS NOT NULL
    GROUP BY product_name, sale_date, price
    QUALIFY row_number() OVER (
        PARTITION BY product_name, sale_date ORDER BY count(*) DESC, price DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY sale_date)
            - row_number() OVER (PARTITION BY product_name, price ORDER BY sale_date) AS island
    FROM daily
)
SELECT product_name, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY product_name ORDER BY min(sale_date)) AS valid_until,
       price, count(*) AS selling_days
FROM islands GROUP BY product_name, price, island
"""


def sales_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    return demand.price_elasticity(_read_sales(spark, data_dir))


SALES_PRICE_ELASTICITY_SQL = """
SELECT product_name, observations,
       if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(height) < 1e-9, 0, height) AS intercept
FROM (
    SELECT product_name, count(*) AS observations,
           regr_slope(ln(quantity), ln(price)) AS slope,
           regr_intercept(ln(quantity), ln(price)) AS height
    FROM product_sales WHERE product_name IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT price) >= 2
)
"""


def sales_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue per product for the latest four weeks."""
    output_dir = Workspace(spark, "forecast").root
    return estimates.forecast_sales(_read_sales(spark, data_dir), output_dir)[
        "forecasts"
    ]
