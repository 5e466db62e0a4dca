"""Tests for synthetic data: value ranges, uniformity, determinism and the export job."""

import ipaddress
import math
import re
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallymill.functions.romanisation import RUSSIAN_TO_LATIN
from tallymill.jobs.logs import generate_traffic
from tallymill.jobs.reports import traffic_report
from tallymill.jobs.user_export import export_users
from tallymill.operators import dictionary
from tallymill.operators import synthetic as operators
from tallymill.operators.exports import CELL_COLUMNS
from tallymill.operators.protection import decrypt_columns
from tallymill.plans import lookups, synthetic
from tallymill.plans.settings import AS_OF_DATE, SAMPLE_KEY
from tallymill.sources.archive import Archive
from tallymill.sources.dictionaries import Dictionary
from tallymill.sources.editions import get_latest_edition
from tallymill.sources.splits import SplitReader
from tests.comparison import assert_rows, collect_rows, run_sql

CONTROL_VALUES = tuple(operators.CONTROL_ROW.values())
CYRILLIC_TO_LATIN = str.maketrans(RUSSIAN_TO_LATIN)


def lines(list_name, data_dir):
    _, rows = run_sql(
        f"SELECT entry FROM lookup_entries WHERE list_name = '{list_name}'", data_dir
    )
    return [entry.strip() for (entry,) in rows]


def count_rows(table_name, data_dir):
    return run_sql(f"SELECT count(*) FROM {table_name}", data_dir)[1][0][0]


def assert_uniform(values, low, high):
    standard_error = math.sqrt(((high - low + 1) ** 2 - 1) / 12 / len(values))
    assert low <= min(values) and max(values) <= high
    assert abs(statistics.fmean(values) - (low + high) / 2) <= 5 * standard_error


def assert_drawn_from(values, choices):
    counts = Counter(values)
    assert counts.keys() <= set(choices)
    for choice, weight in Counter(choices).items():
        probability = weight / len(choices)
        stddev = math.sqrt(len(values) * probability * (1 - probability))
        assert abs(counts[choice] - len(values) * probability) <= 5 * stddev + 3


@pytest.fixture(scope="module")
def users(spark, medium_dir):
    return sorted(collect_rows(synthetic.generate_users(spark, medium_dir)))


@pytest.fixture(scope="module")
def plain_export(spark, medium_dir):
    return collect_rows(synthetic.user_export_plain(spark, medium_dir))


@pytest.fixture(scope="module")
def vocabulary(spark):
    value_lists = ["Ян", " Юлия "], ["Омск", "Тула"], ["@a.example", "@b.example"]
    return operators.UserVocabulary(
        *(Dictionary.from_values(spark, v) for v in value_lists), RUSSIAN_TO_LATIN
    )


def test_generated_users_match_expected_distributions(users, medium_dir):
    ids, names, emails, cities, ages, salaries, dates = zip(*users, strict=True)
    assert list(ids) == list(range(count_rows("user_exports", medium_dir)))
    assert_drawn_from(names, lines("names", medium_dir))
    assert_drawn_from(cities, lines("cities", medium_dir))
    domains = [
        emails[n].removeprefix(f"{names[n].translate(CYRILLIC_TO_LATIN)}{n}")
        for n in ids
    ]
    assert_drawn_from(domains, lines("domains", medium_dir))
    assert_drawn_from(ages, range(18, 96))
    assert_uniform(salaries, 10_000, 150_000)
    assert_uniform([(AS_OF_DATE - day).days for day in dates], 1, 365)
    assert abs(statistics.correlation(ages, salaries)) < 5 / math.sqrt(len(ids))


def test_plain_export_injects_nulls_within_limit_and_adds_control_row(
    users, plain_export
):
    assert [row[1:] for row in plain_export if row[0]] == [CONTROL_VALUES]
    exported = sorted(row[1:] for row in plain_export if not row[0])
    cell_pairs = [
        pair
        for rows in zip(exported, users, strict=True)
        for pair in zip(*rows, strict=True)
    ]
    assert all(cell in (None, original) for cell, original in cell_pairs)
    max_nulls = (len(users) + 1) // 20
    assert 0.9 * max_nulls <= sum(cell is None for cell, _ in cell_pairs) <= max_nulls


def test_masked_export_applies_codebook_to_plain_export(
    spark, medium_dir, plain_export
):
    codes = str.maketrans(lookups.codebook(spark, medium_dir).codes)
    expected = [
        tuple(str(cell).lower().translate(codes) for cell in r[1:])
        for r in plain_export
    ]
    assert_rows(synthetic.user_export_masked(spark, medium_dir), expected)


def test_encrypted_export_decrypts_to_original_users(spark, medium_dir, users):
    export_df = synthetic.user_export_encrypted(spark, medium_dir)
    expected = [
        (row == CONTROL_VALUES, row[0], *map(str, row))
        for row in [CONTROL_VALUES, *users]
    ]
    assert_rows(decrypt_columns(export_df, CELL_COLUMNS, SAMPLE_KEY), expected)
    assert len({token for row in export_df.collect() for token in row[2:]}) == 7 * len(
        expected
    )


def test_encrypted_export_is_read_in_one_scan(spark, medium_dir, monkeypatch, capsys):
    scans, read_lines = [], SplitReader.lines
    monkeypatch.setattr(
        SplitReader, "lines", lambda *args: scans.append(1) or read_lines(*args)
    )
    synthetic.user_export_encrypted(spark, medium_dir).explain()
    plan = capsys.readouterr().out
    assert len(scans) == plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"rows": -1, "protection": "none"}, "row count"),
        ({"rows": None, "protection": "none"}, "row count"),
        ({"rows": 1, "protection": "rot13"}, "rot13"),
        ({"rows": 1}, "encryption needs a key"),
        ({"rows": 1, "protection": "mask"}, "needs a codebook"),
        ({"rows": 1, "protection": "none", "sweep": True}, "sweep needs a key"),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    spark, vocabulary, tmp_path, arguments, message
):
    with pytest.raises(ValueError, match=message):
        export_users(
            Archive(spark, str(tmp_path)), vocabulary, as_of=AS_OF_DATE, **arguments
        )
    assert not list(tmp_path.iterdir())


def test_export_of_zero_users_writes_control_row(spark, vocabulary, tmp_path):
    archive = Archive(spark, str(tmp_path))
    export_users(archive, vocabulary, 0, AS_OF_DATE, nulls=True, protection="none")
    assert collect_rows(archive.read().select("file_name", "id")) == [
        ("2024-07-31-dev.csv", "9999")
    ]


def test_generated_rows_depend_on_seed_not_partitioning(spark, vocabulary, monkeypatch):
    def generate(seed):
        users_df = operators.generate_users(
            spark, 200, vocabulary, AS_OF_DATE, seed, null_draws=10
        )
        logs_df = operators.generate_web_logs(spark, 200, AS_OF_DATE, seed)
        return set(users_df.collect()), set(logs_df.collect())

    expected = generate(1)
    monkeypatch.setattr(operators, "_GENERATED_ROWS_PER_TASK", 19)
    assert generate(1) == expected
    assert all(a.isdisjoint(b) for a, b in zip(generate(2), expected, strict=True))


def test_web_logs_match_expected_distributions_and_round_trip_through_csv(
    spark, medium_dir
):
    requests = collect_rows(synthetic.generate_web_logs(spark, medium_dir))
    assert len(requests) == count_rows("web_traffic", medium_dir)
    ips, timestamps, methods, urls, codes, sizes = zip(*requests, strict=True)
    assert len({ipaddress.IPv4Address(ip) for ip in ips}) > 0.99 * len(ips)
    assert (
        all(re.fullmatch("[a-z]+(/[a-z]+)*", url) for url in urls)
        and len(set(urls)) > 100
    )
    start = datetime(2024, 1, 1)
    span_seconds = (datetime(2024, 7, 31) - start).total_seconds()
    assert_uniform([(ts - start).total_seconds() for ts in timestamps], 0, span_seconds)
    assert_uniform(sizes, 100, 10_000)
    pairs = [
        (m, c) for m in ("GET", "POST", "PUT", "DELETE") for c in (200, 301, 404, 500)
    ]
    assert_drawn_from(list(zip(methods, codes, strict=True)), pairs)
    assert sorted(
        collect_rows(synthetic.web_log_generate(spark, medium_dir))
    ) == sorted(requests)


def test_traffic_report_reads_only_latest_generated_output(spark, tmp_path):
    for row_count in (50, 30):
        generate_traffic(spark, row_count, AS_OF_DATE, str(tmp_path / "fake"))
    traffic_path = f"{get_latest_edition(spark, str(tmp_path / 'fake'))}/traffic"
    report = traffic_report(spark, traffic_path, str(tmp_path / "report"))
    assert sum(count for _, count in collect_rows(report["methods"])) == 30
    assert spark.sql("SELECT request_date FROM traffic").count() == 30


def test_dictionary_sample_assigns_each_insert_a_city_weighted_by_frequency(
    spark, medium_dir
):
    cities = [
        city for _, city in collect_rows(synthetic.dictionary_sample(spark, medium_dir))
    ]
    assert len(cities) == count_rows("table_inserts", medium_dir)
    assert_drawn_from(cities, lines("cities", medium_dir))


def test_sampled_value_is_independent_of_other_rows(spark, vocabulary):
    def sample(df):
        return set(
            operators.dictionary_sample(
                df, "id", vocabulary.cities, 1, "city"
            ).collect()
        )

    assert sample(spark.range(10, 50, 3).repartition(4)) < sample(spark.range(100))


def test_emails_concatenate_romanised_name_number_and_domain(spark, odd_dir):
    names_query = (
        "SELECT insert_no, name FROM table_inserts WHERE destination = 'first_name'"
    )
    expected = [
        (
            insert_no,
            None if name is None else f"{name.translate(CYRILLIC_TO_LATIN)}{insert_no}",
        )
        for insert_no, name in run_sql(names_query, odd_dir)[1]
    ]
    emails_df = synthetic.derive_emails(spark, odd_dir)
    assert_rows(emails_df.drop("email"), expected)
    assert all(
        (local is None) == (email is None)
        for _, local, email in collect_rows(emails_df)
    )
    domains = [
        email.removeprefix(local)
        for _, local, email in collect_rows(emails_df.dropna())
    ]
    assert_drawn_from(domains, lines("domains", odd_dir))


def test_samples_uniformly_from_large_domain_dictionary(spark, table, tmp_path):
    entries = [("domains", f"{n:05}", f"@{n}.example") for n in range(20_000)]
    entries += [
        ("names", "0", "Ян"),
        ("cities", "0", "Омск"),
        ("romanisation", "Я", "Ya"),
    ]
    lookup_df = table(entries, "list_name string, entry_key string, entry string")
    lookup_df.write.parquet(str(tmp_path / "lookup_entries.parquet"))
    vocabulary = lookups.vocabulary(spark, str(tmp_path))
    user_rows = operators.generate_users(
        spark, 900, vocabulary, AS_OF_DATE, 1
    ).collect()
    assert_uniform(
        [int(re.search(r"@(\d+)", user.email)[1]) for user in user_rows], 0, 19_999
    )
    assert synthetic.dictionary_load(spark, str(tmp_path)).count() == 20_002


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("is_long", [False, True])
def test_only_large_dictionaries_are_range_partitioned(
    spark, table, tmp_path, monkeypatch, capsys, is_long
):
    rows = [
        ("3", " b "),
        ("1", "ё"),
        (None, "first"),
        ("2", None),
        ("1", "ё"),
        ("4", ""),
    ]
    table(rows, "position string, line string").write.parquet(str(tmp_path / "lines"))
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    if is_long:
        monkeypatch.setattr(dictionary, "_ONE_TASK_BYTES", 0)
    loaded = Dictionary.from_lines(lines_df)
    assert ("rangepartitioning" in capsys.readouterr().out) == is_long
    assert_rows(loaded.entries, list(enumerate(["first", "ё", "ё", None, "b", ""])))
    assert (loaded.size, loaded.text_bytes) == (6, 10)
    assert Dictionary.from_lines(lines_df.filter("position = 'none'")).size == 0


def test_injected_nulls_stay_within_limit(spark, medium_dir):
    _, books = run_sql("FROM books ORDER BY book_id", medium_dir)
    result = sorted(collect_rows(synthetic.inject_nulls(spark, medium_dir)))
    for book, (*cells, injected_count) in zip(books, result, strict=True):
        changed = [new for old, new in zip(book, cells, strict=True) if old != new]
        assert cells[0] == book[0] and set(changed) <= {None}
        assert len(changed) <= injected_count <= cells.count(None)
    max_nulls = len(books) // 20
    assert 0.9 * max_nulls <= sum(row[-1] for row in result) <= max_nulls


@pytest.mark.usefixtures("as_if_large")
def test_null_injection_ignores_row_order_and_skips_small_tables(table):
    def inject(rows):
        return operators.inject_nulls(
            table(rows, "id bigint, a int, b int"), "id", ["a", "b"], 1
        )

    rows = [(n**3 - 500, 1, 2) for n in range(200)]
    assert_rows(inject(rows[::-1]), collect_rows(inject(rows)))
    assert_rows(inject(rows[:19]), [(*row, 0) for row in rows[:19]])
