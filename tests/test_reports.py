"""Tests for report and log jobs on small files with known results. All inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill import schemas
from tallymill.functions.masking import Codebook
from tallymill.jobs import logs, reports
from tallymill.operators.text import long_words_upper
from tallymill.sources.editions import read_latest_table
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def file(tmp_path):
    def write_file(name, *lines):
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path / name)

    return write_file


def read_stored_column(edition, table_name, column):
    """Return the values of a stored column in part-file order."""
    part_files = sorted(Path(edition.path(table_name)).glob("part-*"))
    return [
        value
        for part_file in part_files
        for value in pq.read_table(part_file)[column].to_pylist()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sales_report_sorts_by_date_and_breaks_ties_ascending(spark, file, tmp_path):
    sales_path = file(
        "sales.csv",
        "product_name,quantity,price,date",
        "чай,2,50,2024-06-03",
        "кофе,1,100,2024-06-02",
        "соль,,5,2024-06-01",
        ",1,1,",
    )
    report = reports.sales_report(spark, sales_path, str(tmp_path / "out"))
    assert_rows(report["products"], [("чай", 100), ("кофе", 100), ("соль", 0)])
    assert [
        sale_date.day for sale_date in read_stored_column(report, "dates", "sale_date")
    ] == [1, 2, 3]
    assert collect_rows(report["best"]) == [("кофе", 100, date(2024, 6, 2), 100)]


def test_sales_report_without_sales_has_no_best_row(spark, file, tmp_path):
    sales_path = file("sales.csv", "product_name,quantity,price,sale_date")
    assert reports.sales_report(spark, sales_path, str(tmp_path / "out"))[
        "best"
    ].isEmpty()


def test_books_report_writes_every_section(spark, file, tmp_path):
    books_path = file(
        "books.csv",
        "book_id,title,author_id,genre,price,publish_date",
        "1,Old,1,Crime,50,2000-12-31",
        "2,Cheap,1,Crime,10,2001-01-01",
        "3,Dear,2,Poetry,40,2010-01-01",
        "4,Orphan,3,Poetry,99,2010-01-01",
    )
    authors_path = file("authors.csv", "author_id,name", "1,Ada", "2,Bo")
    report = reports.books_report(
        spark, books_path, authors_path, str(tmp_path / "out")
    )
    assert report["catalogue"].columns.count("author_id") == 1
    assert ("books", "price", 5, "decimal(18,2)") in collect_rows(report["schemas"])
    assert read_stored_column(report, "top_authors", "revenue") == [
        Decimal(60),
        Decimal(40),
    ]
    assert read_stored_column(report, "author_means", "name") == ["Bo", "Ada"]
    assert read_stored_column(report, "recent_books", "title") == ["Dear", "Cheap"]


def test_movies_report_weights_budgets_by_cast_and_registers_views(
    spark, file, tmp_path
):
    movies_path = file(
        "m.csv", ",".join(schemas.MOVIES), "1,A,Drama,,10", "2,B,Drama,,40"
    )
    actors_path = file(
        "a.csv", "actor_id,name,birth_date,country", "1,Twin,,X", "2,Twin,,X"
    )
    roles_path = file("r.csv", "movie_id,actor_id", "1,1", "1,2", "2,1")
    report = reports.movies_report(
        spark, movies_path, actors_path, roles_path, str(tmp_path / "out")
    )
    assert collect_rows(report["genre_budgets"]) == [("Drama", 20.0)]
    assert collect_rows(report["busiest_actor"]) == [("Twin", 3)]
    assert collect_rows(report["same_country"]) == [("A", "X", 2)]
    assert report["movie_actors_preview"].count() == 3
    for view, expected_count in {
        "movies": 2,
        "actors": 2,
        "movie_actors": 3,
        "movie_cast": 3,
    }.items():
        assert spark.sql(f"SELECT * FROM {view}").count() == expected_count


def test_weather_report_date_range_is_inclusive(spark, file, tmp_path):
    readings_path = file(
        "w.csv",
        "station_id,date,temperature,precipitation",
        "1,2023-01-01,1,2",
        "1,2023-12-31,3,2",
        "2,2023-06-01,NaN,3",
        "2,2024-01-01,5,9",
    )
    start = date(2023, 1, 1)
    end = date(2023, 12, 31)
    output_dir = str(tmp_path / "out")
    report = reports.weather_report(spark, readings_path, output_dir, start, end)
    assert collect_rows(report["wettest"]) == [(1, 4.0)]
    assert read_stored_column(report, "months", "avg_temperature") == [3.0, None, 3.0]
    with pytest.raises(ValueError, match="after its end"):
        reports.weather_report(spark, readings_path, output_dir, end, start)


def test_log_report_counts_last_line_without_trailing_newline(spark, file, tmp_path):
    line_template = '192.0.2.{} - - [28/Jul/2024:12:00:00 +0000] "{} {} HTTP/1.1" 200 1'
    requests = [(1, "POST", "/a"), (2, "GET", "/b"), (1, "GET", "/a"), (3, "GET", "/b")]
    log_path = file(
        "access.log", *(line_template.format(*request) for request in requests)
    )
    logs.log_report(spark, log_path, str(tmp_path / "report.txt"))
    assert (tmp_path / "report.txt").read_text(encoding="utf-8").splitlines() == [
        "Отчет о логе веб-сервера",
        "=" * 24,
        "Общее количество запросов: 4",
        "Количество уникальных IP-адресов: 3",
        "",
        "Количество запросов по методам:",
        "GET 3",
        "POST 1",
        "",
        "Самый популярный URL:",
        "2 /b",
    ]


def test_log_report_for_empty_log_has_no_top_url(spark, file, tmp_path):
    report_df = logs.log_report(spark, file("access.log"), str(tmp_path / "report.txt"))
    lines = [line for _, line in collect_rows(report_df)]
    assert (lines[2], lines[-1]) == (
        "Общее количество запросов: 0",
        "Самый популярный URL:",
    )


LOG_SCHEMA = "line_id bigint, file_name string, line string"


def test_malformed_lines_are_quarantined_unchanged(table, tmp_path):
    valid_line = '192.0.2.1 - - [01/Jul/2024:01:00:00 +0300] "GET / HTTP/1.1" 200 -'
    edition = logs.convert_logs_to_traffic(
        table([(1, "a", valid_line), (2, "b", " junk\t")], LOG_SCHEMA), str(tmp_path)
    )
    assert collect_rows(edition["quarantine"]) == [(2, "b", " junk\t")]
    assert Path(edition.path("traffic"), "request_date=2024-06-30").is_dir()


@pytest.mark.usefixtures("as_if_large")
def test_mask_logs_partitions_by_file_and_preserves_line_order(table, tmp_path):
    log_df = table(
        [(n, f"{n % 2}.log", f" A\t-  aB {n}") for n in range(60, 0, -1)], LOG_SCHEMA
    )
    edition = logs.mask_logs(log_df, Codebook({"a": "<>"}), str(tmp_path))
    part_files = sorted(Path(edition.path("logs"), "file_name=1.log").glob("part-*"))
    lines = "".join(part_file.read_text() for part_file in part_files).splitlines()
    assert lines == [f" <>\t-  <>b {n}" for n in range(1, 60, 2)]


def test_partition_traffic_by_day_is_idempotent(spark, table, tmp_path):
    timestamps = [datetime(2024, 6, 1, 23, 59), datetime(2024, 6, 2), None]
    traffic_df = table(
        [("ip", ts, "GET", "/", 200, 1) for ts in timestamps], schemas.TRAFFIC
    )
    logs.partition_traffic_by_day(traffic_df, str(tmp_path))
    edition = logs.partition_traffic_by_day(traffic_df, str(tmp_path))
    assert len(list(Path(edition.path("traffic")).glob("request_date=*"))) == 3
    assert read_latest_table(spark, str(tmp_path), "traffic").count() == 3


def test_long_words_upper_preserves_order_and_duplicates(table):
    words_df = table([(["plum", "fig", "cherry", "plum"],)], "words array<string>")
    assert collect_rows(long_words_upper(words_df, "words")) == [
        (0, "PLUM"),
        (2, "CHERRY"),
        (3, "PLUM"),
    ]
