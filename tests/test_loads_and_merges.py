"""Test constraint-checked loads and merges: idempotency, failure recovery and quarantine."""

from datetime import date, datetime

import pytest

from tallymill import schemas
from tallymill.jobs import merges
from tallymill.jobs.table_loads import (
    ConstrainedTable,
    ConstraintViolationError,
    load_if_valid,
    load_names,
)
from tallymill.operators.constraints import SCORES
from tallymill.sources.stored_table import LoadId, StoredTable
from tests.comparison import assert_rows, collect_rows
from tests.failures import stopped_before_publishing

INSERTS_SCHEMA = (
    "insert_no bigint, destination string, id string, name string, score string"
)
DAYS = [date(2024, 6, day) for day in (1, 2, 3)]


@pytest.fixture
def scores(table):
    return lambda *rows: table(
        [(insert_no, "scores", *cells) for insert_no, *cells in rows], INSERTS_SCHEMA
    )


def stored(spark, path):
    return StoredTable.open(spark, str(path)).read()


def test_strict_load_with_violation_leaves_table_unchanged(spark, scores, tmp_path):
    target = ConstrainedTable(spark, str(tmp_path), SCORES)
    target.insert(scores((1, "7", "A", "5")), LoadId("first"), strict=True)
    with pytest.raises(ConstraintViolationError, match="duplicate_id"):
        target.insert(
            scores((2, "8", "B", "5"), (3, "007", "C", "5")),
            LoadId("next"),
            strict=True,
        )
    assert collect_rows(target.outcomes()) == [(1, "stored", 7, "A", 5)]


def test_single_violation_aborts_load_for_all_tables(spark, table, tmp_path):
    valid_rows = [(1, "last_name", "1", "A", None), (2, "scores", "1", "A", "5")]
    database_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "report")
    with pytest.raises(ConstraintViolationError, match="violations"):
        invalid_df = table([*valid_rows, (3, "scores", "2", "B", None)], INSERTS_SCHEMA)
        load_if_valid(invalid_df, str(database_dir), LoadId("only"), output_dir)
    assert not database_dir.exists()
    load_if_valid(
        table(valid_rows, INSERTS_SCHEMA), str(database_dir), LoadId("only"), output_dir
    )
    assert collect_rows(stored(spark, database_dir / "last_name" / "rows")) == [
        (1, "A", 1)
    ]


def test_interrupted_load_can_be_retried(spark, scores, tmp_path):
    target = ConstrainedTable(spark, str(tmp_path), SCORES)
    inserts_df = scores((1, "7", None, "5"), (2, "7", "", " 4"), (3, "+7", "C", "3"))
    with stopped_before_publishing("rows/commits"):
        target.insert(inserts_df, LoadId("only"))
    assert target.rows.read().isEmpty()
    for _ in range(2):
        target.insert(inserts_df, LoadId("only"))
    assert collect_rows(target.rows.read()) == [(7, "", 4, 2)]
    rejected = [(1, "null_name", "7", None, "5"), (3, "duplicate_id", "+7", "C", "3")]
    assert_rows(target.quarantine.read(), rejected)


def test_load_names_sorts_full_names_and_is_idempotent(table, tmp_path):
    people = {
        "1": ("Азов", "Ян", "Ильич"),
        "2": ("Ясин", "Ян", ""),
        "3": ("Ким", None, "Ильич"),
    }
    name_parts = [
        (destination, person_id, name, None)
        for person_id, names in people.items()
        for destination, name in zip(
            ("last_name", "first_name", "patronymic"), names, strict=True
        )
    ]
    inserts_df = table(
        [(insert_no, *part) for insert_no, part in enumerate(name_parts)],
        INSERTS_SCHEMA,
    )
    for _ in range(2):
        result = load_names(
            inserts_df, str(tmp_path / "db"), LoadId("only"), str(tmp_path / "out")
        )
    assert collect_rows(result["full_names"]) == [
        (3, None),
        (2, "Ясин Ян "),
        (1, "Азов Ян Ильич"),
    ]


def test_merge_scores_handles_out_of_order_batches_and_quarantines_invalid_rows(
    spark, scores, tmp_path
):
    newer_df = scores((9, "1", "New", "5"), (8, "1", "X", "n/a"))
    merges.merge_scores(newer_df, str(tmp_path), LoadId("b"))
    merged_df = merges.merge_scores(
        scores((1, "01", "Old", "2")), str(tmp_path), LoadId("a")
    )
    assert collect_rows(merged_df) == [(1, "New", 5, 9, 2)]
    assert collect_rows(stored(spark, tmp_path / "quarantine")) == [
        (8, "bad_score", "1", "X", "n/a")
    ]


def test_single_row_upsert_appends_one_row_until_compaction(spark, scores, tmp_path):
    initial_df = scores(*((i, str(i), "A", "1") for i in range(50)))
    merges.merge_scores(initial_df, str(tmp_path), LoadId("a"))
    current = StoredTable.open(spark, str(tmp_path / "current"))
    initial_files = set(current.read().inputFiles())
    merged_rows = collect_rows(
        merges.merge_scores(scores((99, "7", "B", "2")), str(tmp_path), LoadId("b"))
    )
    assert (
        initial_files < set(current.read().inputFiles())
        and current.read_unreduced().count() == 51
    )
    assert len(merged_rows) == 50 and (7, "B", 2, 99, 2) in merged_rows
    current.compact()
    assert_rows(current.read_unreduced(), merged_rows)
    assert current.load_names() == {"a", "b"} and len(current.unused_folders()) == 2


def test_older_export_does_not_overwrite_newer_values(table, tmp_path):
    def make_export_df(record_id, day, name):
        record = (record_id, f"{day}-dev.csv", "1", name, *[None] * 5)
        return table([record], schemas.EXPORT_RECORDS)

    for export_df in (
        make_export_df(1, DAYS[2], None),
        make_export_df(2, DAYS[0], "Old"),
        make_export_df(2, DAYS[0], "Old"),
    ):
        users_df = merges.merge_users(export_df, str(tmp_path))
    assert collect_rows(users_df) == [(1, *[None] * 6, DAYS[0], DAYS[2])]


def test_traffic_batches_are_counted_exactly_once_after_interruption(table, tmp_path):
    noon = datetime(2024, 6, 1, 12)
    rows = [("ip", noon, "GET", "/", 404, 10, day) for day in DAYS]
    schema = schemas.with_file_date(schemas.TRAFFIC)
    merges.merge_clients(table(rows[1:2], schema), str(tmp_path))
    with stopped_before_publishing("commits"):
        merges.merge_clients(table(rows, schema), str(tmp_path))
    for _ in range(2):
        totals_df = merges.merge_clients(table(rows, schema), str(tmp_path))
    assert collect_rows(totals_df) == [("ip", 3, 3, 30, noon, noon)]


def test_filter_on_merged_dates_is_pushed_down_to_scan(spark, table, tmp_path, capsys):
    days = [date(2024, 6, day) for day in range(1, 7)]
    table([(day,) for day in days], "file_date date").write.parquet(str(tmp_path / "t"))
    is_unmerged = merges.file_date_not_in([days[4], days[0], days[1]])
    unmerged_df = spark.read.parquet(str(tmp_path / "t")).filter(is_unmerged)
    assert_rows(unmerged_df, [(days[2],), (days[3],), (days[5],)])
    unmerged_df.explain("formatted")
    assert "GreaterThan(file_date,2024-06-02)" in capsys.readouterr().out


@pytest.mark.parametrize("order", ["ab", "ba", "aba"])
def test_weather_files_with_same_date_merge_in_any_order(spark, table, tmp_path, order):
    null_key_row = (None, DAYS[0], 1.0, 1.0, DAYS[1])
    files = {
        "a": [(1, DAYS[0], 20.0, 0.0, DAYS[1]), null_key_row],
        "b": [
            (1, DAYS[0], 21.0, 0.0, DAYS[1]),
            (2, DAYS[0], 5.0, 0.0, DAYS[1]),
            null_key_row,
        ],
    }
    for name in order:
        readings_df = table(files[name], schemas.with_file_date(schemas.WEATHER))
        merged_df = merges.merge_weather(readings_df, str(tmp_path), LoadId(name))
    assert_rows(merged_df, files["b"][:2])
    assert_rows(stored(spark, tmp_path / "quarantine"), [null_key_row, null_key_row])


def test_interrupted_weather_merge_leaves_previous_version_readable(
    spark, table, tmp_path
):
    schema = schemas.with_file_date(schemas.WEATHER)
    initial_row = (1, DAYS[0], 20.0, 0.0, DAYS[0])
    corrected_row = (1, DAYS[0], None, 1.0, DAYS[1])
    null_key_row = (None, DAYS[0], 1.0, 1.0, DAYS[1])
    merges.merge_weather(table([initial_row], schema), str(tmp_path), LoadId("a"))
    with stopped_before_publishing("current/commits"):
        merges.merge_weather(
            table([corrected_row, null_key_row], schema), str(tmp_path), LoadId("b")
        )
    assert collect_rows(stored(spark, tmp_path / "current")) == [initial_row]
    retry_df = table([initial_row, corrected_row, null_key_row], schema)
    merged_df = merges.merge_weather(retry_df, str(tmp_path), LoadId("b"))
    assert collect_rows(merged_df) == [corrected_row]
    assert collect_rows(stored(spark, tmp_path / "quarantine")) == [null_key_row]
