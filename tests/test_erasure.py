"""Test user erasure. All email addresses and keys are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallymill.functions.fernet import FernetKey
from tallymill.functions.masking import Codebook
from tallymill.jobs.erasure import erase_users
from tallymill.operators.protection import decrypt_columns
from tallymill.plans import exports, lookups
from tallymill.plans.settings import SAMPLE_KEY
from tallymill.schemas import EXPORT_RECORDS
from tallymill.sources.archive import Archive
from tallymill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows

KEY = FernetKey.generate()
CODEBOOK = Codebook.generate()


def make_export_record(record_id, file_name, email):
    return (
        record_id,
        file_name,
        str(record_id),
        "Ann",
        email,
        'a,"b"\n',
        None,
        None,
        None,
    )


@pytest.mark.usefixtures("as_if_large")
def test_erases_users_from_plain_masked_and_encrypted_exports(spark, table, tmp_path):
    def encrypt(text, key=KEY):
        return spark.range(1).select(key.encrypt(F.lit(text))).first()[0]

    def mask(text):
        return "".join(map(CODEBOOK.codes.get, text))

    erased_emails = [
        "ЁЖ@a.example",
        "x@Gone.example",
        mask("ёж@a.example"),
        mask("y@gone.example"),
    ]
    erased_emails += [
        encrypt("ёж@A.example"),
        f"b'{encrypt('z@gone.example')}'",
        *["ёж@a.example"] * 20,
    ]
    readable = [
        None,
        " ёж@a.example",
        "x@not-gone.example",
        mask("bo@a.example"),
        encrypt("None"),
    ]
    unreadable = [
        encrypt("ёж@a.example", FernetKey.generate()),
        encrypt("ёж@a.example")[:-4],
    ]
    retained_rows = [
        make_export_record(n, "a.csv", email)
        for n, email in enumerate(readable + unreadable)
    ]
    erased_rows = [
        make_export_record(n, "ab"[n % 2] + ".csv", email)
        for n, email in enumerate(erased_emails, start=100)
    ]
    requests_df = table([("Ёж@a.example",), ("ёж@a.example",), (None,)], "email string")
    records_df = table(retained_rows + erased_rows, EXPORT_RECORDS)

    snapshot = erase_users(
        records_df, requests_df, ["GONE.example"], KEY, CODEBOOK, str(tmp_path)
    )
    assert_rows(
        snapshot["records"], [(*row, row[4] in unreadable) for row in retained_rows]
    )
    assert_rows(snapshot["report"], [("a.csv", 13, 7, 2), ("b.csv", 13, 0, 0)])
    archive_df = Archive(spark, snapshot.path("archive")).read().drop("run")
    assert_rows(archive_df, [row[1:] for row in retained_rows])


def test_full_archive_erasure_matches_python_reference(spark, medium_dir):
    records_df = read_table(spark, medium_dir, "user_exports")
    rows = collect_rows(records_df)
    codes = lookups.codebook(spark, medium_dir).codes
    emails_df = records_df.select("record_id", "email")
    decrypted_by_id = dict(
        collect_rows(decrypt_columns(emails_df, ["email"], SAMPLE_KEY))
    )
    listed_emails = {
        row[4] for row in rows if row[1] == "users-copy.csv" and "@" in (row[4] or "")
    }
    requested_emails = {
        email.lower() for email in listed_emails - {"test@test.example"}
    }

    def unmask(text):
        chars = []
        while text:
            matches = (
                (char, code) for char, code in codes.items() if text.startswith(code)
            )
            char, code = next(matches, (text[0], text[0]))
            chars, text = [*chars, char], text[len(code) :]
        return "".join(chars)

    expected = []
    for row in rows:
        cell = row[4] or ""
        is_token = cell.startswith(("gAAAAA", "b'gAAAAA"))
        candidates = (
            [decrypted_by_id[row[0]] or ""] if is_token else [cell, unmask(cell)]
        )
        normalized = [candidate.lower() for candidate in candidates]
        if not any(
            text in requested_emails or text.endswith("@dunbox.example")
            for text in normalized
        ):
            expected.append(
                (*row[:2], is_token and decrypted_by_id[row[0]] is None, *row[2:])
            )
    assert (
        requested_emails
        and len(expected) < len(rows)
        and any(row[2] for row in expected)
    )
    assert_rows(exports.exports_erase_users(spark, medium_dir), expected)
