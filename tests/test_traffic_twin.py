"""Tests for synthetic traffic, checked against distributions computed in plain Python."""

import ipaddress
from collections import Counter
from datetime import datetime

import pytest

from tallymill.jobs import logs
from tallymill.models import traffic_twin
from tallymill.models.traffic_twin import fidelity, generate_requests, fit_profile
from tallymill.plans.traffic import traffic_synthetic_twin
from tallymill.schemas import TRAFFIC
from tallymill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows


def shape(requests):
    def size_bucket(size):
        return size if size is None else (size < 0, len(str(abs(size))))

    def count_frequencies(column):
        counts = Counter(row[column] for row in requests)
        return counts.pop(None, 0), sorted(counts.values())

    hours = Counter(row.ts and (row.ts.date(), row.ts.hour) for row in requests)
    responses = Counter(
        (r.method, r.response_code, size_bucket(r.response_size)) for r in requests
    )
    return hours, responses, count_frequencies("ip"), count_frequencies("url")


@pytest.fixture(scope="module")
def real(spark, odd_dir):
    return read_table(spark, odd_dir, "web_traffic")


@pytest.fixture(scope="module")
def profile(real, tmp_path_factory):
    return logs.profile_traffic(real, str(tmp_path_factory.mktemp("profile"))).tables


def test_synthetic_traffic_matches_distributions_without_leaking_values(
    spark, odd_dir, real
):
    requests = real.collect()
    synthetic = traffic_synthetic_twin(spark, odd_dir).collect()
    assert shape(synthetic) == shape(requests)
    for column in ("ip", "url"):
        assert {row[column] for row in synthetic} & {
            row[column] for row in requests
        } == {None}
    assert all(ipaddress.ip_address(row.ip) for row in synthetic if row.ip is not None)
    assert all(row.url.startswith("/") for row in synthetic if row.url is not None)
    assert {row.ts for row in synthetic} & {row.ts for row in requests} == {None}


def test_profile_contains_no_real_ips_or_urls(real, profile):
    stored = {
        cell
        for df in profile.values()
        for row in df.collect()
        for cell in map(str, row)
    }
    assert not stored & {
        cell for row in real.select("ip", "url").collect() for cell in row if cell
    }


def test_generated_rows_depend_on_seed_not_partitioning(profile, request, monkeypatch):
    baseline = collect_rows(generate_requests(profile, 500, seed=1))
    assert not set(baseline) & set(
        collect_rows(generate_requests(profile, 500, seed=2).dropna())
    )
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(traffic_twin, "task_count", lambda _: 7)
    assert len(baseline) == 500
    assert_rows(generate_requests(profile, 500, seed=1), baseline)


def test_scaling_up_preserves_distributions_with_ip_independent_of_method(
    real, profile
):
    df = generate_requests(profile, 10 * real.count(), seed=1).checkpoint()
    report = fidelity(real, df).collect()
    assert all(
        row.real_values == row.twin_values and row.distance < 1e-9 for row in report
    )
    assert all(row.distance > 0.2 for row in fidelity(real, df.limit(9)).collect())
    (top_ip, count), *_ = Counter(row.ip for row in df.collect()).most_common()
    get_ratio = df.filter(df.ip == top_ip).filter("method = 'GET'").count() / count
    assert get_ratio == pytest.approx(
        df.filter("method = 'GET'").count() / df.count(), abs=0.05
    )


def test_refitting_on_synthetic_and_extreme_values_leaks_no_ips_or_urls(table, profile):
    # This hour does not exist in the session's time zone (daylight saving gap).
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    sizes = [-(2**63), -1, 0, 2**63 - 1]
    extremes = [
        (f"{n}.0.0.1", dst_gap_ts, "", "?", 0, sizes[n % 4]) for n in range(256)
    ]
    df = (
        generate_requests(profile, 50, seed=1)
        .union(table(extremes, TRAFFIC))
        .checkpoint()
    )
    requests = df.collect()
    synthetic = generate_requests(fit_profile(df), 306, 1).collect()
    assert shape(synthetic) == shape(requests)
    assert not {cell for r in synthetic for cell in (r.ip, r.url) if cell} & set(
        sum(requests, ())
    )


def test_empty_profile_can_only_generate_zero_rows(table):
    empty_profile = fit_profile(table([], TRAFFIC))
    assert generate_requests(empty_profile, 0, seed=1).isEmpty()
    with pytest.raises(ValueError, match="no requests"):
        generate_requests(empty_profile, 1, seed=1)
