"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallymill.operators import sketches
from tallymill.plans import access_log, traffic
from tests.comparison import assert_rows, collect_rows, run_sql


def test_unique_ip_count_is_exact_at_low_cardinality(spark, odd_dir):
    period_starts = {
        "day": "ts::DATE",
        "week": "date_trunc('week', ts)::DATE",
        "all": "NULL::DATE",
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start} AS start, count(*), count(DISTINCT ip) FROM web_traffic
            WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY start"""
        for grain, start in period_starts.items()
    )
    assert_rows(traffic.approx_unique_ips(spark, odd_dir), run_sql(sql, odd_dir)[1])


def test_high_cardinality_ip_estimate_is_accurate_and_ignores_duplicates(spark):
    requests_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS ip",
        "timestamp_ntz'2024-06-03' + make_dt_interval(id % 3) AS ts",
    )
    estimates_df = sketches.unique_ips_by_period(
        sketches.daily_ip_sketches(requests_df)
    ).drop("requests")
    estimates = collect_rows(estimates_df)
    assert len(estimates) == 5
    for grain, _, unique_ips in estimates:
        assert unique_ips == pytest.approx(
            100_000 if grain == "day" else 200_000, rel=0.05
        )
    duplicated_sketches_df = sketches.daily_ip_sketches(
        requests_df.union(requests_df).repartition(5)
    )
    assert_rows(
        sketches.unique_ips_by_period(duplicated_sketches_df).drop("requests"),
        estimates,
    )
    assert duplicated_sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 140_000


@pytest.mark.usefixtures("as_if_large")
def test_heavy_hitter_urls_are_within_error_bounds(spark, medium_dir):
    counts_sql = (
        f"SELECT url, count(*) FROM ({access_log.ACCESS_LOG_FIELDS_SQL}) GROUP BY ALL"
    )
    exact_counts = dict(run_sql(counts_sql, medium_dir)[1])
    total = sum(exact_counts.values())
    heavy_hitters = collect_rows(access_log.approx_heavy_urls(spark, medium_dir))
    assert {url for url, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in heavy_hitters
    }
    for url, estimated_count, total_lines in heavy_hitters:
        assert exact_counts[url] >= 0.004 * total and total_lines == total
        assert abs(estimated_count - exact_counts[url]) <= 0.001 * total


@pytest.mark.usefixtures("as_if_large")
def test_heavy_hitters_are_detected_among_many_rare_urls(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 2)
    log_df = spark.range(400_000, numPartitions=6).selectExpr(
        "CASE WHEN id < 2000 THEN '' WHEN id % 251 = 0 THEN 'below' ELSE string(id) END AS url"
    )
    assert collect_rows(sketches.approx_frequent_urls(log_df)) == [
        ("", pytest.approx(2_000, abs=400), 400_000)
    ]
    assert sketches.approx_frequent_urls(log_df.filter("url = 'absent'")).isEmpty()


def test_approx_quantiles_are_within_rank_error(spark, medium_dir):
    _, groups = run_sql(
        """SELECT ts::DATE, method, list(response_size ORDER BY response_size) FROM web_traffic
           WHERE ts IS NOT NULL AND response_size IS NOT NULL GROUP BY ALL""",
        medium_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(traffic.approx_size_quantiles(spark, medium_dir))
    }
    assert len(actual) == len(groups)
    for day, method, sizes in groups:
        count, *estimates = actual[day, method]
        assert count == len(sizes) and estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(bisect_left(sizes, value) + 1, bisect_right(sizes, value) + 1)
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )
