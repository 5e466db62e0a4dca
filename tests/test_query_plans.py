"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallymill.operators.synthetic import generate_users
from tallymill.plans import lookups
from tallymill.plans.catalogue import all_queries
from tallymill.plans.settings import AS_OF_DATE
from tallymill.sources.editions import Edition

QUERIES = all_queries()


@pytest.fixture
def plan(spark, medium_dir, capsys):
    def explain(name):
        QUERIES[name](spark, medium_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    ["traffic_top_ips", "weather_hottest", "log_top_url", "movies_busiest_actor"],
)
def test_top_n_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert (
        count_operators(plan_text, "TakeOrderedAndProject") == 1
        and "rangepartitioning" not in plan_text
    )


@pytest.mark.parametrize("name", ["traffic_daily_top_urls", "sales_monthly_leaders"])
def test_top_n_per_group_applies_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    ("name", "condition", "columns"),
    [
        ("traffic_status_count", "EqualTo(response_code,404)", 1),
        ("weather_wettest_station", "GreaterThanOrEqual(obs_date,2023-01-01)", 3),
        ("weather_heat_waves", "GreaterThanOrEqual(temperature,30.0)", 3),
        ("sales_price_elasticity", "GreaterThan(quantity,0)", 3),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan, name, condition, columns):
    plan_text = plan(name)
    assert condition in re.search("PushedFilters: (.*)", plan_text)[1]
    assert re.search("ReadSchema: (.*)", plan_text)[1].count(":") == columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("sales_line_totals", 0),
        ("sales_by_product", 1),
        ("log_top_url", 1),
        ("exports_protection_audit", 1),
        ("traffic_sessions", 2),
        ("traffic_error_spikes", 2),
        ("weather_gap_fill", 2),
    ],
)
def test_shuffle_counts(plan, name, shuffles):
    assert count_operators(plan(name), "Exchange") == shuffles


@pytest.mark.parametrize(
    "name",
    ["mask_columns", "exports_unmask", "encrypt_columns", "sales_best_product_and_day"],
)
def test_no_python_workers_or_cross_joins(plan, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan(name))


@pytest.mark.usefixtures("as_if_large")
def test_users_are_generated_without_a_shuffle(plan):
    plan_text = plan("generate_users")
    assert (
        count_operators(plan_text, "BroadcastHashJoin"),
        count_operators(plan_text, "Exchange"),
    ) == (3, 0)


def test_null_injection_does_not_shuffle_generated_text(spark, medium_dir, capsys):
    vocabulary = lookups.vocabulary(spark, medium_dir)
    generate_users(
        spark, 10**9, vocabulary, AS_OF_DATE, 1, null_draws=10**7
    ).explain("formatted")
    shuffled_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffled_columns and not re.search(
        "name|email|city|entry", " ".join(shuffled_columns)
    )


def test_best_product_and_day_uses_single_scan(plan):
    assert count_operators(plan("sales_best_product_and_day"), "Scan parquet") == 1


@pytest.fixture
def report_steps(spark, medium_dir, capsys, monkeypatch):
    """Run a report and return the plans of its checkpoints and writes, plus its table names."""
    table_names = []
    original_checkpoint = DataFrame.checkpoint
    original_write = Edition.write

    def explain_and_write(edition, name, df):
        table_names.append(name)
        df.explain("formatted")
        return original_write(edition, name, df)

    def run_report(name):
        QUERIES[name](spark, medium_dir)
        return capsys.readouterr().out, table_names

    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    monkeypatch.setattr(Edition, "write", explain_and_write)
    return run_report


def test_sales_report_scans_csv_once(report_steps):
    assert count_operators(report_steps("sales_revenue_report")[0], "Scan csv") == 1


def test_books_report_sections_share_one_aggregation(report_steps):
    assert report_steps("books_catalog_report")[0].count("partial_sum(price#") == 1


def test_movie_cast_is_aggregated_once_and_not_materialized(report_steps):
    plan_text, table_names = report_steps("movies_cast_report")
    assert (
        count_operators(plan_text, r"\w+Join") == 2
        and count_operators(plan_text, "Expand") == 1
        and "cast" not in table_names
    )
