"""Test that each catalogue query with a reference SQL statement returns the same rows as that SQL."""

import sys

import pytest

from tallymill.plans.catalogue import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
ORDERED_QUERIES = {
    "books_author_avg_price",
    "books_published_after",
    "books_top_authors",
    "full_names",
    "log_report",
    "movies_per_genre",
    "sales_by_date",
    "traffic_daily_bytes",
    "traffic_top_ips",
    "view_preview",
    "weather_hottest",
    "weather_monthly_avg",
}
SKEW_HANDLING_QUERIES = [
    "actor_careers",
    "books_genre_decade_prices",
    "books_published_after",
    "exports_run_quality",
    "movie_cast",
    "sales_daily_trend",
    "sales_product_pareto",
    "traffic_broken_urls",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir),
        REFERENCE_SQL[name],
        odd_dir,
        name in ORDERED_QUERIES,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_skew_handling_preserves_results(spark, odd_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir),
        REFERENCE_SQL[name],
        odd_dir,
        name in ORDERED_QUERIES,
    )
