"""Tests for rewriting archives of any layout, checked against Python's ``csv`` module.

All personal data and keys are synthetic.
"""

import csv
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tallymill.functions.fernet import FernetKey
from tallymill.functions.masking import Codebook
from tallymill.jobs import rewrite
from tallymill.jobs.erasure import erase_from_archive
from tallymill.sources.archive import Archive
from tallymill.sources.runs import HeaderMode
from tests.comparison import assert_rows

KEY = FernetKey.generate()
NEW_KEY = FernetKey.generate()
CODEBOOK = Codebook.generate()
WIDE = "2024-07-01.csv"
BARE = "2024-07-03.csv"
EMPTY = "2024-07-05.csv"
HEADER_RULES = {
    WIDE: HeaderMode.REPEATED,
    BARE: HeaderMode.NONE,
    EMPTY: HeaderMode.FIRST,
}
HEADER = ["", "name", "2024"]
EDGE_CASE_CELLS = [
    '5" disk',
    "a,b",
    "two\r\nlines",
    "",
    " Ёж ",
    '"',
    "None",
    "id",
    "last",
]
WIDE_ROWS = [[str(n), *EDGE_CASE_CELLS[: n % 10]] for n in range(45)] + [
    HEADER,
    [""],
    ["x"],
    ["x"],
]
HEADERLESS_ROWS = [["Ann Lee", "Omsk"], ["id", "name"], ["Ann Lee", "Omsk"]]


def create_archive(spark, archive_dir, exports):
    archive_dir.mkdir()
    for name, rows in exports.items():
        with open(archive_dir / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
    return Archive(spark, str(archive_dir))


def read_part_files(edition, export_name):
    """Return the rows of each part file of an export in the edition's archive, in path order."""
    export_dir = Path(urlparse(edition.path("archive")).path, export_name)
    rows_per_file = []
    for path in sorted(export_dir.rglob("part-*")):
        with open(path, newline="", encoding="utf-8") as file:
            rows_per_file.append(list(csv.reader(file)))
    return rows_per_file


def get_data_rows(header, rows_per_file):
    assert all(rows[0] == header for rows in rows_per_file)
    return [row for rows in rows_per_file for row in rows[1:]]


def tokens(spark, key, *plaintexts):
    encrypted = F.transform(
        F.lit(list(plaintexts)), lambda plaintext: key.encrypt(plaintext)
    )
    return spark.range(1).select(encrypted).first()[0]


def test_key_rotation_only_changes_old_key_tokens(spark, tmp_path):
    (old_token,), (new_token,) = tokens(spark, KEY, "a"), tokens(spark, NEW_KEY, "b")
    rows = [
        ["id", "note"],
        [f"b'{old_token}'", new_token],
        [old_token[:-4], 'plain, "text"'],
    ]
    archive = create_archive(
        spark, tmp_path / "in", {"a_safe.csv": rows, "b.csv": HEADERLESS_ROWS}
    )
    edition = rewrite.rotate_archive(archive, KEY, NEW_KEY, str(tmp_path / "out"))
    (rotated, unchanged), corrupt_row = get_data_rows(
        rows[0], read_part_files(edition, "a_safe.csv")
    )
    assert (
        rotated.startswith("gAAAAA")
        and rotated != old_token
        and unchanged == new_token
        and corrupt_row == rows[2]
    )
    assert_rows(edition["report"], [("a_safe.csv", 0, 2, 1)])


def test_key_rotation_decrypts_each_record_once_and_does_not_sort_plaintext(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(method, get_df):
        def wrapper(instance, *args):
            plans.append(get_df(instance)._jdf.queryExecution().optimizedPlan())
            return method(instance, *args)

        return wrapper

    rows = [["id", "name"], tokens(spark, KEY, "1", "Ann")]
    archive = create_archive(spark, tmp_path / "in", {"a_safe.csv": rows})
    monkeypatch.setattr(
        DataFrame, "collect", capture_plan(DataFrame.collect, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        capture_plan(DataFrameWriter.text, lambda writer: writer._df),
    )
    rewrite.rotate_archive(archive, KEY, NEW_KEY, str(tmp_path / "out"))
    write_plan, verify_plan = (plan for plan in plans if "aesDecrypt" in str(plan))
    # The write plan falls back to the new key for cells that the old key cannot decrypt.
    assert [str(plan).count("unbase64(") for plan in (write_plan, verify_plan)] == [
        2,
        1,
    ]
    while write_plan.nodeName() != "Sort":
        write_plan = write_plan.child()
    assert "opened" not in list(write_plan.schema().fieldNames())


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.usefixtures("small_splits")
def test_erasure_matches_email_in_any_cell(spark, table, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    target_token, other_token = tokens(spark, KEY, "Bo@a.example", "cy@a.example")
    masked_email = "".join(map(CODEBOOK.codes.get, "x@gone.example"))
    erased_rows = [
        [*EDGE_CASE_CELLS, cell]
        for cell in ["bo@a.example"] * 60 + [target_token, masked_email]
    ]
    retained_rows = [
        *WIDE_ROWS,
        [other_token, "x@not-gone.example"],
        [target_token[:-4]],
    ]
    wide_export = [
        HEADER,
        erased_rows[0],
        *retained_rows[:20],
        *erased_rows[1:],
        *retained_rows[20:],
    ]
    archive = create_archive(
        spark,
        tmp_path / "in",
        {WIDE: wide_export, BARE: erased_rows[-2:], EMPTY: [HEADER]},
    )
    erasure_requests = table([("BO@a.example",), (None,)], "email string"), [
        "gone.example"
    ]
    edition = erase_from_archive(
        archive, *erasure_requests, KEY, CODEBOOK, str(tmp_path / "out"), HEADER_RULES
    )
    assert (
        len(read_part_files(edition, WIDE)) > 2
        and get_data_rows(HEADER, read_part_files(edition, WIDE)) == retained_rows
    )
    assert read_part_files(edition, BARE) == [[]]
    assert_rows(
        edition["report"], [(WIDE, 62, 50, 1), (BARE, 2, 0, 0), (EMPTY, 0, 0, 0)]
    )


def test_rejects_ambiguous_headers(spark, tmp_path):
    archive = create_archive(
        spark, tmp_path / "in", {"a_safe.csv": [["gAAAAAmade-up"]]}
    )
    for header_mode, expected_error in {
        None: "declare which",
        HeaderMode.FIRST: "starts with tokens",
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            rewrite.rotate_archive(
                archive, KEY, NEW_KEY, str(tmp_path / "out"), header_mode
            )


def test_decrypt_archive_without_protected_exports_returns_empty_archive(
    spark, tmp_path
):
    archive = create_archive(spark, tmp_path / "in", {BARE: HEADERLESS_ROWS})
    edition = rewrite.decrypt_archive(archive, KEY, str(tmp_path / "out"))
    assert (
        edition["report"].isEmpty()
        and not Archive(spark, edition.path("archive")).runs()
    )
