"""Jobs that publish estimates along with their error metrics or reusable sketches."""

from pyspark.sql import DataFrame

from tallymill.models.book_prices import estimate_prices, price_errors
from tallymill.models.demand import forecast_errors, revenue_forecast
from tallymill.operators.sketches import daily_ip_sketches, unique_ips_by_period
from tallymill.sources.editions import Edition


def count_visitors(traffic: DataFrame, output: str) -> Edition:
    """Write one compact sketch of IP addresses per day and derive all distinct counts from them."""
    with Edition(traffic.sparkSession, output) as edition:
        sketches = edition.write("sketches", daily_ip_sketches(traffic))
        edition.write("unique_ips", unique_ips_by_period(sketches))
    return edition


def forecast_sales(sales: DataFrame, output: str) -> Edition:
    """Forecast each product's latest four weeks from earlier ones, and report the errors."""
    with Edition(sales.sparkSession, output) as edition:
        forecasts = edition.write("forecasts", revenue_forecast(sales))
        edition.write("errors", forecast_errors(forecasts))
    return edition


def estimate_book_prices(books: DataFrame, output: str) -> Edition:
    """Estimate every book's price, and report the errors on held-out books."""
    with Edition(books.sparkSession, output) as edition:
        estimates = edition.write("estimates", estimate_prices(books.drop("title")))
        edition.write("errors", price_errors(estimates))
    return edition
