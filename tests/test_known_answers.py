"""Edge-case tests for operators, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallymill import schemas
from tallymill.functions.romanisation import RUSSIAN_TO_LATIN
from tallymill.models.demand import price_elasticity
from tallymill.operators import (
    access_log,
    books,
    constraints,
    exports,
    inspection,
    movies,
    sales,
    sketches,
    timelines,
    traffic,
    weather,
)
from tallymill.operators.integrity import find_key_violations
from tallymill.operators.text import romanised_collisions
from tests.comparison import assert_rows, collect_rows

# In the session time zone, daylight saving time starts on this day (02:00 jumps to 03:00).
DAY = date(2024, 3, 10)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset):
    return DAY + timedelta(days=offset)


def make_timestamp(hours=0, minutes=0, seconds=0):
    return datetime(2024, 3, 10) + timedelta(
        hours=hours, minutes=minutes, seconds=seconds
    )


def make_request(ip="a", ts=make_timestamp(), method="GET", url="/", code=200, size=1):
    return ip, ts, method, url, code, size


@pytest.fixture
def requests(table):
    return lambda *rows: table(rows, schemas.TRAFFIC)


@pytest.fixture
def sold(table):
    def make_sales_df(*rows):
        decimal_rows = [
            (name, quantity, price and Decimal(price), sale_date)
            for name, quantity, price, sale_date in rows
        ]
        return table(decimal_rows, schemas.SALES)

    return make_sales_df


@pytest.fixture
def readings(table):
    return lambda *rows: table([(*row, None) for row in rows], schemas.WEATHER)


def test_gap_of_exactly_thirty_minutes_continues_session(requests):
    df = requests(
        make_request(ts=make_timestamp(-0.25), url=None, size=None),
        make_request(ts=make_timestamp(0, 15), url="/b", size=2),
        make_request(ts=make_timestamp(0, 15), url="/a", size=3),
        make_request(ts=make_timestamp(0, 45) + ONE_MICROSECOND, url=None, size=None),
        make_request(ip=None),
        make_request(ts=None),
    )
    next_session_start = make_timestamp(0, 45) + ONE_MICROSECOND
    expected = [
        ("a", make_timestamp(-0.25), make_timestamp(0, 15), 3, 5, "/a", "/b"),
        ("a", next_session_start, next_session_start, 1, 0, None, None),
    ]
    assert_rows(timelines.sessionise(df), expected)


def test_page_transitions_include_thirty_minute_gap_and_break_ties_by_url(requests):
    page_views = [
        (make_timestamp(-0.25), "/b"),
        (make_timestamp(-0.25), "/a"),
        (make_timestamp(-0.25), "/a"),
        (make_timestamp(0.25), "/b"),
    ]
    df = requests(
        *(
            make_request(ts=ts, url=url)
            for ts, url in [
                *page_views,
                (make_timestamp(0.75) + ONE_MICROSECOND, "/c"),
                (make_timestamp(1), None),
            ]
        ),
        *(
            make_request("b", make_timestamp(0, minute), url=url)
            for minute, url in enumerate(["/a", "/b"] * 2)
        ),
    )
    expected = [
        ("/a", "/b", 3, 2, 1.0),
        ("/b", "/b", 1, 1, 0.5),
        ("/b", "/a", 1, 1, 0.5),
    ]
    assert_rows(timelines.page_transitions(df), expected)


def test_retention_weeks_start_on_monday_and_include_zero_retention(requests):
    visits = [
        ("a", make_timestamp(24) - ONE_MICROSECOND),
        ("b", make_timestamp()),
        ("a", make_timestamp(24 * 15)),
        ("c", make_timestamp(24)),
        (None, make_timestamp(200)),
    ]
    expected = [
        (day(-6), day(-6), 0, 2, 2, 1.0),
        (day(-6), day(1), 1, 2, 0, 0.0),
        (day(-6), day(15), 3, 2, 1, 0.5),
        (day(1), day(1), 0, 1, 1, 1.0),
        (day(1), day(15), 2, 1, 0, 0.0),
    ]
    assert_rows(
        timelines.weekly_retention(
            requests(*(make_request(*visit) for visit in visits))
        ),
        expected,
    )


def test_burst_window_excludes_request_exactly_sixty_seconds_earlier(requests):
    window_end = make_timestamp(2, 20, 30)
    df = requests(
        *[
            make_request("too slow", window_end),
            make_request("just in time", window_end),
        ]
        * 19,
        make_request("too slow", make_timestamp(2, 19, 30)),
        make_request("just in time", make_timestamp(2, 19, 30) + ONE_MICROSECOND),
        *[
            make_request("twice", make_timestamp(5)),
            make_request("twice", make_timestamp(4)),
        ]
        * 20,
    )
    expected = [
        ("just in time", 20, window_end, 19),
        ("twice", 20, make_timestamp(4), 40),
    ]
    assert_rows(timelines.detect_rate_bursts(df), expected)


def test_top_ten_urls_break_ties_by_url_descending(requests):
    df = requests(
        *(make_request(url=url) for url in "abcdefghijk"),
        make_request("b", url="k"),
        make_request(None, url="k"),
        make_request(ts=make_timestamp(24), url="a"),
        make_request(url=None),
    )
    tied_rows = [
        (DAY, rank, url, 1, 1) for rank, url in enumerate("jihgfedcb", start=2)
    ]
    expected = [(DAY, 1, "k", 3, 2), *tied_rows, (day(1), 1, "a", 1, 1)]
    assert_rows(traffic.daily_top_urls(df), expected)


def test_top_ten_ips_break_ties_by_ip_ascending(requests):
    df = requests(
        *(make_request(ip) for ip in [None, *"kjihgfedcbak"]),
        *[make_request("j", url=None)] * 5,
    )
    expected = [("k", 2), *((ip, 1) for ip in "abcdefghi")]
    assert_rows(traffic.traffic_top_ips(df), expected, ordered=True)


def test_method_status_and_byte_aggregates_handle_nulls(requests):
    df = requests(
        make_request(ts=make_timestamp(24) - ONE_MICROSECOND, code=404, size=2**32),
        make_request(method="get", code=None, size=2**32),
        make_request(ts=make_timestamp(24), method=None, size=None),
        make_request(ts=None, code=404, size=7),
    )
    assert_rows(traffic.traffic_by_method(df), [("GET", 2), ("get", 1), (None, 0)])
    assert_rows(traffic.traffic_status_count(df), [(2,)])
    assert_rows(traffic.traffic_status_count(df, 500), [(0,)])
    daily_bytes_df = traffic.traffic_daily_bytes(traffic.traffic_to_date(df))
    assert_rows(daily_bytes_df, [(DAY, 2**33), (day(1), None), (None, 7)], ordered=True)


def test_url_is_broken_only_strictly_after_last_success(requests):
    df = requests(
        *(
            make_request(ip, make_timestamp(hour), code=404)
            for hour, ip in enumerate(["a", "a", "b", None], 1)
        ),
        make_request("c", make_timestamp(2)),
        make_request(ts=make_timestamp(1), url="/back", code=404),
        make_request(ts=make_timestamp(2), url="/back"),
        make_request(ts=make_timestamp(5), url="/never", code=404),
        make_request(ts=None, url="/never"),
        make_request(url="/fine"),
    )
    expected = [
        ("/", 5, 4, 2, make_timestamp(2), make_timestamp(3)),
        ("/back", 2, 1, 1, make_timestamp(2), None),
        ("/never", 2, 1, 1, None, make_timestamp(5)),
    ]
    assert_rows(traffic.broken_urls(df), expected)


def test_rollup_distinguishes_null_groups_from_subtotals(requests):
    null_request = make_request(method=None, code=None, size=None)
    df = requests(make_request(size=5), make_request(None, size=2), null_request)
    expected = [
        (3, DAY, "GET", 200, 2, 1, 7),
        (3, DAY, None, None, 1, 1, None),
        (2, DAY, "GET", None, 2, 1, 7),
        (2, DAY, None, None, 1, 1, None),
        (1, DAY, None, None, 3, 1, 7),
        (0, None, None, None, 3, 1, 7),
    ]
    assert_rows(traffic.status_rollup(df), expected)


def test_spike_requires_five_errors_and_over_three_times_trailing_24_hour_rate(
    requests,
):
    def make_hourly_requests(hour, error_count, non_error_count):
        return [
            make_request(ts=make_timestamp(hour), code=code)
            for code in [599] * error_count + [600] * non_error_count
        ]

    hourly_counts = [(0, 1, 2), (24, 5, 0), (49, 0, 30), (50, 4, 0), (51, 5, 0)]
    df = requests(
        *(row for counts in hourly_counts for row in make_hourly_requests(*counts))
    )
    expected = [
        (make_timestamp(0), 3, 1, 0, 0, False),
        (make_timestamp(24), 5, 5, 3, 1, False),
        (make_timestamp(49), 30, 0, 0, 0, False),
        (make_timestamp(50), 4, 4, 30, 0, False),
        (make_timestamp(51), 5, 5, 34, 4, True),
    ]
    assert_rows(traffic.error_spikes(df), expected)


def test_size_quantiles_return_observed_values_beyond_double_precision(requests):
    df = requests(
        make_request(size=1), make_request(size=2**53 + 1), make_request(size=2**63 - 1)
    )
    assert_rows(
        sketches.size_quantiles(df), [(DAY, "GET", 3, 2**53 + 1, 2**63 - 1, 2**63 - 1)]
    )


def test_blank_and_truncated_log_lines_are_counted(table):
    lines = [
        'a - - [t z] "GET /x',
        ' a\t-  - [t z] "POST /y',
        'b - - [t z] "GET',
        "b cut",
        "",
    ]
    log_df = access_log.log_fields(table([(line,) for line in lines], "line string"))
    assert_rows(access_log.log_request_count(log_df), [(5,)])
    assert_rows(access_log.log_unique_ips(log_df), [(3,)])
    assert_rows(
        access_log.log_method_counts(log_df), [("GET", 2), ("POST", 1), ("", 2)]
    )


def test_line_totals_are_exact(sold):
    line_items = [(3, "0.10"), (-2, "1.25"), (None, "1"), (1, None)]
    df = sold(*(("a", quantity, price, DAY) for quantity, price in line_items))
    expected = [(Decimal("0.30"),), (Decimal("-2.50"),), (None,), (None,)]
    assert_rows(sales.sales_line_totals(df).select("total"), expected)


def test_rolling_weekly_revenue_includes_six_preceding_days(sold):
    next_week_sales = (None, -1, "3", day(7)), ("a", 1, None, day(7))
    df = sold(("a", 1, "10", day(0)), *next_week_sales, ("a", 1, "9", None))
    zero_sales_days = [(day(offset), 0, 0, 10, 10) for offset in range(1, 7)]
    assert_rows(
        sales.daily_trend(df),
        [(day(0), 1, 10, 10, 10), *zero_sales_days, (day(7), 2, -3, -3, 7)],
    )


def test_cumulative_share_can_exceed_one_with_returns(sold):
    df = sold(
        ("b", 1, "5", None),
        ("B", 5, "1", DAY),
        ("c", 1, None, DAY),
        ("d", -1, "2", DAY),
    )
    expected = [
        ("B", 1, 5, 5, 0.625),
        ("b", 2, 5, 10, 1.25),
        ("c", 3, 0, 10, 1.25),
        ("d", 4, -2, 8, 1.0),
    ]
    assert_rows(sales.product_pareto(df), expected)
    assert_rows(
        sales.product_pareto(df.filter("price IS NULL")), [("c", 1, 0, 0, None)]
    )


def test_top_products_are_compared_with_previous_calendar_month(sold):
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    df = sold(
        *((name, 1, "2", date(2023, 12, 31)) for name in "dcba"),
        ("d", 1, "7", january),
        ("d", 1, None, march),
    )
    tied_rows = [
        (december, rank, name, 2, None) for rank, name in enumerate("abc", start=1)
    ]
    expected = [*tied_rows, (january, 1, "d", 7, 2), (march, 1, "d", 0, None)]
    assert_rows(sales.monthly_top_products(df), expected)


def test_reverting_to_earlier_price_starts_new_period(sold):
    prices = [
        (0, "5"),
        (0, "5"),
        (0, "9"),
        (3, "5"),
        (4, "5"),
        (4, "6"),
        (5, None),
        (9, "5"),
    ]
    df = sold(*(("a", 1, price, day(offset)) for offset, price in prices))
    expected = [
        ("a", day(0), day(4), 5, 2),
        ("a", day(4), day(9), 6, 1),
        ("a", day(9), None, 5, 1),
    ]
    assert_rows(sales.price_periods(df), expected)


def test_elasticity_requires_ten_valid_sales_and_two_distinct_prices(sold):
    elastic_sales = [("a", 8, "1", None), ("a", 2, "2", DAY)] * 5
    insufficient_sales = [("b", 8, "1", DAY)] * 8 + [
        ("b", 2, "2", DAY),
        ("b", -1, "2", DAY),
        ("b", 1, "0", DAY),
    ]
    df = sold(*elastic_sales, *insufficient_sales, *[("c", 1, "3", DAY)] * 10)
    assert_rows(price_elasticity(df), [("a", 10, -2.0, math.log(8))])


def test_hottest_readings_break_ties_by_date(readings):
    df = readings(
        *((1, reading_date, 30.0) for reading_date in (None, day(2), day(1), day(1))),
        *(
            (2, DAY, temperature)
            for temperature in (math.nan, math.inf, None, 31.0, 29.0)
        ),
    )
    hottest_readings = [
        (DAY, 31.0),
        (day(1), 30.0),
        (day(1), 30.0),
        (day(2), 30.0),
        (None, 30.0),
    ]
    expected = [
        (rank, *reading) for rank, reading in enumerate(hottest_readings, start=1)
    ]
    assert_rows(weather.weather_hottest(df), expected, ordered=True)


def test_monthly_baseline_averages_readings_not_yearly_means(readings):
    previous_year_rows = [(1, date(2023, 3, 5), 2.0)] * 3
    df = readings(
        *previous_year_rows, (1, DAY, 10.0), (1, DAY, math.nan), (2, DAY, 0.3)
    )
    expected = [
        (1, date(2023, 3, 1), 3, 2.0, 4.0, -2.0),
        (1, date(2024, 3, 1), 1, 10.0, 4.0, 6.0),
        (2, date(2024, 3, 1), 1, 0.3, 0.3, 0.0),
    ]
    assert_rows(weather.monthly_anomalies(df), expected)


def test_heat_wave_includes_thirty_degrees_and_ends_on_invalid_day(readings):
    highs = [29.9, 30.0, 33.0, 30.0, math.nan, 35.0, 35.0]
    same_day_readings = (1, day(2), 5.0), (1, day(6), 36.0)
    df = readings(
        *((1, day(offset), high) for offset, high in enumerate(highs)),
        *same_day_readings,
    )
    assert_rows(weather.heat_waves(df), [(1, day(1), day(3), 3, 33.0)])


def test_gaps_are_linearly_interpolated_between_daily_means(readings):
    first_day_rows = (1, DAY, -4.0), (1, DAY, 0.0), (2, DAY, 1.0)
    df = readings(*first_day_rows, (1, day(1), math.inf), (1, day(3), 4.0))
    filled_rows = [
        (1, DAY, -2.0, False),
        (1, day(1), 0.0, True),
        (1, day(2), 2.0, True),
    ]
    assert_rows(
        weather.fill_gaps(df),
        [*filled_rows, (1, day(3), 4.0, False), (2, DAY, 1.0, False)],
    )


def test_duplicate_author_doubles_genre_counts_but_not_decade_counts(table):
    book_specs = [(1, "Crime", 0, 1990), (1, "Crime", 2, 1999)]
    book_specs += [(2, "Crime", 3, 1995), (2, "Crime", 15, 1995)]
    book_specs += [(2, None, None, 2000), (9, "Crime", 99, 1990)]
    rows = [
        (
            book_id,
            "T",
            author_id,
            genre,
            None if price is None else Decimal(price),
            date(year, 1, 1),
        )
        for book_id, (author_id, genre, price, year) in enumerate(book_specs)
    ]
    input_dfs = table(rows, schemas.BOOKS), table(
        [(1, "A"), (1, "a"), (2, None)], schemas.AUTHORS
    )
    assert_rows(books.books_per_genre(*input_dfs), [("Crime", 6), (None, 1)])
    expected = [("Crime", 1990, 4, 2, 5.0, 2.5), (None, 2000, 1, 1, None, None)]
    assert_rows(books.genre_decade_prices(*input_dfs), expected)


def test_genre_counts_and_actor_careers_with_duplicate_rows(table):
    movie_rows = [
        (1, "A", "War", day(1)),
        (1, "A", "War", day(1)),
        (1, "A", "Drama", day(2)),
    ]
    movie_rows += [(2, None, None, DAY), (3, "C", None, None)]
    movies_df = table([(*row, None) for row in movie_rows], schemas.MOVIES)
    expected_counts = [("War", 2), ("Drama", 1), (None, 1)]
    assert_rows(movies.movies_per_genre(movies_df), expected_counts, ordered=True)
    roles_df = table(
        [(1, 1), (1, 1), (2, 1), (3, 1), (9, 1), (3, 2), (1, 9)], schemas.ROLES
    )
    actors_df = table(
        [(actor_id, "Twin", None, None) for actor_id in (1, 1, 2, 3)], schemas.ACTORS
    )
    expected = [(1, 3, DAY, day(2), "Drama"), (2, 1, None, None, None)]
    assert_rows(movies.actor_careers(movies_df, roles_df, actors_df), expected)


def test_each_key_reports_first_matching_violation(table):
    author_rows = [(1, "A"), (2, "B"), (2, None), (3, None), (3, None), (4, "D")]
    referencing_df = table([(1,), (3,), (7,), (None,), (None,)], "author_id bigint")
    orphan_rows = [(7, "unknown", 0, 1), (None, "unknown", 0, 2)]
    expected = [
        (2, "conflicting", 2, 0),
        (3, "repeated", 2, 1),
        (4, "unused", 1, 0),
        *orphan_rows,
    ]
    assert_rows(
        find_key_violations(
            table(author_rows, schemas.AUTHORS), referencing_df, "author_id"
        ),
        expected,
    )


def test_romanised_collisions_ignore_case_and_surrounding_spaces(table):
    spellings = "Игорь", " ИГОРЬ ", "Игор", "igor", "igor", "Ян", "ян", "ь", "ъ", None
    name_rows = [("x", name) for name in spellings]
    df = table([*name_rows, ("y", "Игор")], "destination string, name string")
    assert_rows(
        romanised_collisions(df, RUSSIAN_TO_LATIN, "destination"),
        [("x", "igor", 3, 5, "igor")],
    )


def test_run_quality_allows_one_null_in_nineteen_users_but_not_eighteen(table):
    def user(user_id, age="18", salary="150000", city="c"):
        return user_id, "n", "e", city, age, salary, "d"

    header = exports.CELL_COLUMNS
    control_row = ("9999", "Probe", "test@test.example", None, "99", "99", "d")
    edge_case_rows = [
        user("1", "17", "9999"),
        user("1", " 95", "150001"),
        user("01", "95", "10000"),
    ]
    run_rows = [
        header,
        control_row,
        user("x", city=None),
        *(user(str(n)) for n in range(18)),
    ]
    csv_rows = [*edge_case_rows, user(None), *run_rows, header, *run_rows[:-1]]
    records = [(10 * index, "a.csv", *cells) for index, cells in enumerate(csv_rows)]
    df = table([*records, (1, "a_safe.csv", *user("1"))], schemas.EXPORT_RECORDS)
    expected = [
        (0, 4, 0, True, 2, 2, 1),
        (1, 19, 1, True, 0, 0, 0),
        (3, 18, 1, False, 0, 0, 0),
    ]
    assert_rows(exports.check_run_quality(df).drop("file_name"), expected)


def test_all_sixteen_constraints_count_violations_independently(table):
    score_rows = [
        ("7", "😀" * 40, " +2147483647 "),
        ("007", " " * 41, "2147483648"),
        (None, None, None),
    ]
    name_rows = [
        ("last_name", raw_id) for raw_id in ("7", "9223372036854775808", "", "1.0")
    ] + [("other", None)]
    rows = [("scores", *row) for row in score_rows] + [
        (*row, None, None) for row in name_rows
    ]
    inserts_df = table(rows, "destination string, id string, name string, score string")
    violation_counts = collect_rows(
        constraints.constraint_check(inserts_df, constraints.TABLES)
    )
    rules_violated_once = (
        "id_null id_unique name_length name_null score_null score_type".split()
    )
    assert len(violation_counts) == 16
    assert [row for row in violation_counts if row[2]] == [
        ("last_name", "id_type", 3),
        *(("scores", rule, 1) for rule in rules_violated_once),
    ]


def test_preview_sorts_rows_and_profile_counts_nulls(table):
    df = table(
        [(None, "n"), (2, ""), (1, None), (1, "b"), (1, "B")], "n int, `a.b` string"
    )
    expected_preview = [(1, 1, "B"), (2, 1, "b"), (3, 1, None), (4, 2, "")]
    assert_rows(
        inspection.view_preview(df, "sample", 4), expected_preview, ordered=True
    )
    assert_rows(
        inspection.table_profile(df),
        [("n", 1, "int", 5, 1), ("a.b", 2, "string", 5, 1)],
    )
