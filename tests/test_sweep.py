"""Tests for the archive and its encryption sweep. All users and keys are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallymill.functions.fernet import FernetKey
from tallymill.jobs.recovery import rotate_key
from tallymill.operators.exports import (
    CELL_COLUMNS,
    check_control_rows,
    check_run_quality,
)
from tallymill.operators.protection import decrypt_columns, encrypt_columns
from tallymill.plans import lookups
from tallymill.plans.settings import SAMPLE_KEY
from tallymill.runtime.workspace import Workspace
from tallymill.schemas import RAW_USERS, to_ddl
from tallymill.sources.archive import Archive
from tallymill.sources.runs import HeaderMode, RunFiles
from tallymill.sources.splits import SplitReader
from tallymill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows

KEY = FernetKey.generate()
TODAY = date(2024, 3, 11)
HEADER = ",".join(CELL_COLUMNS)


def make_user(user_id):
    return str(user_id), 'Ann "A", \\', "", "two\r\nlines", " 30 ", "None", "2024-01-01"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, "archive", parent=str(tmp_path))


@pytest.fixture
def archive(spark, workspace):
    return Archive(spark, workspace.root)


@pytest.fixture
def append(archive, table):
    def append_run(day, *user_ids, protected=False):
        return archive.append(
            table([make_user(user_id) for user_id in user_ids], RAW_USERS),
            day,
            protected,
        )

    return append_run


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def snapshot(archive):
    return {
        path: path.read_bytes()
        for path in to_local_path(archive.root).rglob("*")
        if path.is_file()
    }


def read_decrypted_users(archive):
    encrypted_runs = [run for run in archive.runs() if run.name.startswith("swept-")]
    return decrypt_columns(archive.read(encrypted_runs), CELL_COLUMNS, KEY).select(
        *CELL_COLUMNS
    )


def write_export(archive, rows, name="2024-03-01-dev.csv"):
    """Append rows to a single CSV file, as external tools do."""
    with open(
        to_local_path(archive.root) / name, "a", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows(rows)


@pytest.fixture
def opened(table):
    """Read an encrypted run's part files as an external tool would, then decrypt the tokens."""

    def read_decrypted_rows(encrypted_run):
        part_files = sorted(to_local_path(encrypted_run.path).rglob("part-*"))
        rows = [
            row
            for part_file in part_files
            for row in csv.reader(part_file.read_text().splitlines())
        ]
        cells_df = table(
            [(cell, cell) for row in rows for cell in row], "cell string, text string"
        )
        plaintexts = dict(
            collect_rows(decrypt_columns(cells_df, ["text"], KEY).dropna())
        )
        return [
            [f"<{plaintexts[cell]}>" if cell in plaintexts else cell for cell in row]
            for row in rows
        ]

    return read_decrypted_rows


@pytest.fixture
def protected(archive, table):
    """Parse each protected export's part files, with tokens in ``fake_encrypt_rows`` format."""

    def read_decrypted_exports():
        parts_by_export = {
            run.export: [] for run in archive.runs() if run.name.startswith("swept-")
        }
        for run in archive.runs(parts_by_export):
            part_files = sorted(to_local_path(run.path).rglob("part-*"))
            parts_by_export[run.export] += [
                parse_csv_rows(file.read_bytes().decode()) for file in part_files
            ]
        cells = {
            cell
            for parts in parts_by_export.values()
            for part in parts
            for row in part
            for cell in row
        }
        cells_df = table([(cell, cell) for cell in cells], "cell string, text string")
        plaintexts = dict(
            collect_rows(decrypt_columns(cells_df, ["text"], KEY).dropna())
        )

        def decrypt_row(row):
            return [
                f"<{plaintexts[cell]}>" if cell in plaintexts else cell for cell in row
            ]

        return {
            name: [list(map(decrypt_row, part)) for part in parts]
            for name, parts in parts_by_export.items()
        }

    return read_decrypted_exports


def parse_csv_rows(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def fake_encrypt_rows(rows):
    return [[f"<{cell}>" for cell in row] for row in rows]


def write_bytes(archive, suffix, content):
    (to_local_path(archive.root) / f"2024-03-01-{suffix}").write_bytes(content)


def test_append_writes_header_and_escapes_quotes(archive, append):
    run = append(TODAY, 1)
    append(TODAY, 2)
    contents = [
        part_file.read_bytes().decode()
        for part_file in to_local_path(run.path).glob("part-*")
    ]
    assert (
        f'{HEADER}\n1,"Ann ""A"", \\","","two\r\nlines", 30 ,None,2024-01-01\n'
        in contents
    )
    expected_ids = ["id", "1", "id", "2"]
    assert collect_rows(archive.records().select("record_id", "id")) == list(
        enumerate(expected_ids, start=1)
    )


def test_append_evaluates_input_once(spark, archive):
    evaluation_count = spark.sparkContext.accumulator(0)
    users_rdd = spark.sparkContext.parallelize([make_user(1)], 1).map(
        lambda row: evaluation_count.add(1) or row
    )
    archive.append(
        spark.createDataFrame(users_rdd, to_ddl(RAW_USERS)), TODAY, protected=False
    )
    assert evaluation_count.value == 1


def test_append_rejects_empty_run(archive, append):
    with pytest.raises(ValueError, match="at least one row"):
        append(TODAY)
    assert archive.export_names() == []


def test_run_audits_match_for_file_and_table_sources(spark, archive, medium_dir):
    table_df = read_table(spark, medium_dir, "user_exports")
    codebook = lookups.codebook(spark, medium_dir)
    for row in table_df.orderBy("record_id").collect():
        write_export(archive, [[row[column] for column in CELL_COLUMNS]], row.file_name)

    def collect_audit_results(source_df):
        audit_df = check_control_rows(source_df, codebook, SAMPLE_KEY)
        return collect_rows(
            audit_df.orderBy("file_name", "record_id").drop("record_id")
        )

    archive_df = archive.records()
    assert collect_audit_results(archive_df) == collect_audit_results(table_df)
    assert_rows(
        check_run_quality(archive_df),
        collect_rows(check_run_quality(table_df.replace("", None))),
    )


@pytest.fixture
def scans(monkeypatch):
    """Return a list that gains one entry per line scan planned by ``SplitReader.lines``."""
    calls, original_lines = [], SplitReader.lines
    monkeypatch.setattr(
        SplitReader, "lines", lambda *args: calls.append(1) or original_lines(*args)
    )
    return calls


def count_expected_scans(scans, archive, sweep_results, headers=None):
    """Return the number of scans needed to read the encrypted runs using the sweep's counts.

    Also asserts that reusing those counts does not change any record.
    """
    encrypted_runs = [run for run in archive.runs() if run.name.startswith("swept-")]
    baseline = RunFiles(archive.spark, encrypted_runs, headers)
    expected = collect_rows(baseline.records())
    scans.clear()
    precounted = RunFiles(
        archive.spark,
        encrypted_runs,
        headers,
        counted=[f for r in sweep_results for f in r.counted],
    )
    assert precounted.files == baseline.files
    assert_rows(precounted.records(), expected)
    return len(scans)


@pytest.mark.usefixtures("small_splits")
def test_single_line_mode_returns_same_rows_without_prescan(archive, table, scans):
    edge_case_rows = [
        (None,) * 7,
        ("",) * 7,
        ("id", *"abcdef"),
        ("1", 'a "b", c', " ё ", None, "", '"', "\\"),
    ]
    archive.append(table(edge_case_rows * 40, RAW_USERS), TODAY, protected=False)
    encrypted_df = encrypt_columns(
        table([*edge_case_rows, make_user(1), make_user(1)], RAW_USERS),
        CELL_COLUMNS,
        KEY,
    )
    archive.append(encrypted_df, TODAY, protected=True)
    write_bytes(
        archive,
        "50% ё [1]",
        f"{HEADER}\r\n1\r\n\r\n{HEADER}\n\n2,a\r3,,,,,,,b".encode(),
    )
    write_bytes(archive, "empty", b"")
    expected = collect_rows(archive.read())
    scans.clear()
    assert_rows(archive.read(single_line=True), expected)
    assert (len(expected), len(scans)) == (129, len(archive.runs()))
    assert_rows(archive.read([], single_line=True), [])
    expected_headerless = collect_rows(archive.read(headers=HeaderMode.NONE))
    assert_rows(
        archive.read(headers=HeaderMode.NONE, single_line=True), expected_headerless
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (f'{HEADER}\n1,"two\nlines"\n'.encode(), "ends inside a quoted cell"),
        (f'{HEADER}\n1,"two\rlines"\n'.encode(), "ends inside a quoted cell"),
        (f"{HEADER}\n1,Юрий\n".encode("cp1251"), "not UTF-8"),
        (b"id,email,name\n1,a,b\n", "standard header"),
        (b"\nid,email,name\n1,a,b\n", "standard header"),
    ],
)
def test_single_line_mode_fails_on_nonconforming_file(archive, content, complaint):
    # These files intentionally violate the assumptions of single_line=True.
    write_bytes(archive, "dev", content)
    with pytest.raises(PySparkException, match=f"2024-03-01-dev: .*{complaint}"):
        archive.read(single_line=True).count()
