"""Test recovery and auditing of export records against Python reference implementations."""

import base64
import hmac
import re
from collections import defaultdict
from itertools import zip_longest
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.functions.fernet import FernetKey
from tallymill.functions.masking import Codebook
from tallymill.jobs import recovery
from tallymill.operators.exports import CELL_COLUMNS, check_control_rows
from tallymill.operators.protection import (
    decrypt_columns,
    encrypt_columns,
    mask_columns,
)
from tallymill.operators.synthetic import CONTROL_ROW
from tallymill.plans import exports, lookups
from tallymill.plans.settings import NEXT_SAMPLE_KEY, SAMPLE_KEY
from tallymill.schemas import EXPORT_RECORDS, RAW_USERS
from tallymill.sources.archive import Archive
from tallymill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows, run_sql

CONTROL_VALUES = tuple(map(str, CONTROL_ROW.values()))
PROTECTED_EXPORTS_SQL = (
    "SELECT * FROM user_exports WHERE file_name LIKE '%safe%' ORDER BY record_id"
)


def has_valid_signature(cell, key):
    match = re.fullmatch(r"b'(.*)'|(.*)", cell or "", re.DOTALL)
    token = match[1] or match[2] or ""
    if len(token) % 4 or not re.fullmatch(r"[\w-]+=*", token, re.ASCII):
        return False
    raw = base64.urlsafe_b64decode(token)
    return raw[-32:] == hmac.digest(key.secret[:16], raw[:-32], "sha256")


@pytest.fixture
def encrypt(table):
    def encrypt_row(cells, key=SAMPLE_KEY):
        return collect_rows(
            encrypt_columns(table([cells], RAW_USERS), CELL_COLUMNS, key)
        )[0]

    return encrypt_row


def test_bad_cells_counts_cells_without_valid_signature(spark, medium_dir):
    expected = [
        (record_id, sum(not has_valid_signature(cell, SAMPLE_KEY) for cell in cells))
        for record_id, _, *cells in run_sql(PROTECTED_EXPORTS_SQL, medium_dir)[1]
        if any((cell or "").startswith(("gAAAAA", "b'gAAAAA")) for cell in cells)
    ]
    assert {0, 1, 7} <= {bad_count for _, bad_count in expected}
    decrypted_df = exports.exports_decrypt(spark, medium_dir)
    assert_rows(decrypted_df.select("record_id", "bad_cells"), expected)


def test_decryption_restores_nulls_and_quarantines_corrupted_records(
    table, encrypt, tmp_path
):
    tokens = encrypt(("1", " Ёж ", None, "", "none", "5", "x"))
    # The second record is intentionally corrupted.
    corrupted = (f"b'{tokens[0]}'", tokens[1][:-4], None, *tokens[3:])
    rows = [(1, "safe", *tokens), (2, "safe", *corrupted), (3, "plain", *tokens)]
    records_df = table(rows, EXPORT_RECORDS)
    snapshot = recovery.decrypt_exports(records_df, SAMPLE_KEY, str(tmp_path))
    other_cells = (None, None, "none", "5", "x")
    expected = [
        (1, "safe", "1", " Ёж ", *other_cells, 0),
        (2, "safe", "1", None, *other_cells, 2),
    ]
    assert_rows(snapshot["users"], expected)
    assert collect_rows(snapshot["quarantine"]) == [(2, "safe", 2)]


def test_unmasking_matches_left_to_right_decoder(spark, medium_dir):
    char_by_code = {
        code: char for char, code in lookups.codebook(spark, medium_dir).codes.items()
    }

    def tokenize(text):
        while text:
            token = next(
                (code for code in char_by_code if text.startswith(code)), text[0]
            )
            yield token
            text = text.removeprefix(token)

    def decode(cell):
        text = cell and "".join(
            char_by_code.get(token, token) for token in tokenize(cell)
        )
        return None if text == "none" else text

    expected = [
        (record_id, *map(decode, cells))
        for record_id, _, *cells in run_sql(PROTECTED_EXPORTS_SQL, medium_dir)[1]
        if cells[0]
        and all(char_by_code.get(token, "").isdigit() for token in tokenize(cells[0]))
    ]
    assert expected
    assert_rows(exports.exports_unmask(spark, medium_dir), expected)


def test_key_rotation_reencrypts_exactly_the_cells_signed_with_old_key(
    spark, medium_dir
):
    rotated = sorted(collect_rows(exports.exports_key_rotation(spark, medium_dir)))
    new_tokens = []
    for before, after in zip(
        run_sql(PROTECTED_EXPORTS_SQL, medium_dir)[1], rotated, strict=True
    ):
        signed = [has_valid_signature(cell, SAMPLE_KEY) for cell in before[2:]]
        assert after[:2] == (before[0], sum(signed))
        assert [
            old != new for old, new in zip(before[2:], after[2:], strict=True)
        ] == signed
        new_tokens += [
            cell for cell, changed in zip(after[2:], signed, strict=True) if changed
        ]
    assert len(set(new_tokens)) == len(new_tokens) > 0
    assert all(
        has_valid_signature(token, NEXT_SAMPLE_KEY) and token[0] == "g"
        for token in new_tokens
    )


def test_key_rotation_preserves_data_writes_no_plaintext_and_is_idempotent(
    spark, table, encrypt, tmp_path
):
    records_df = table([(1, "a_safe.csv", *encrypt(CONTROL_VALUES))], EXPORT_RECORDS)
    first = recovery.rotate_key(records_df, SAMPLE_KEY, NEXT_SAMPLE_KEY, str(tmp_path))
    archive_df = Archive(spark, first.path("archive")).read()
    assert collect_rows(
        decrypt_columns(archive_df, CELL_COLUMNS, NEXT_SAMPLE_KEY).select(*CELL_COLUMNS)
    ) == [CONTROL_VALUES]
    output_bytes = b"".join(
        path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    )
    assert (
        b"Testburg" not in output_bytes and NEXT_SAMPLE_KEY.secret not in output_bytes
    )
    second = recovery.rotate_key(
        first["records"], SAMPLE_KEY, NEXT_SAMPLE_KEY, str(tmp_path)
    )
    assert collect_rows(second["records"]) == [
        (*collect_rows(first["records"])[0][:-1], 0)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_control_row_check_covers_every_verdict(table, encrypt):
    codebook = Codebook.generate()
    header = tuple(CELL_COLUMNS)
    cases = [
        ("plain", CONTROL_VALUES),
        (
            "masked",
            collect_rows(
                mask_columns(table([CONTROL_VALUES], RAW_USERS), CELL_COLUMNS, codebook)
            )[0],
        ),
        ("encrypted", encrypt(CONTROL_VALUES)),
        ("encrypted", tuple(f"b'{token}'" for token in encrypt(CONTROL_VALUES))),
        ("unverified", encrypt(CONTROL_VALUES, FernetKey.generate())),
        ("unverified", (*CONTROL_VALUES[:-1], None)),
        ("unverified", (None,) * 7),
    ]
    records = [
        (-5, "a", *CONTROL_VALUES),
        (900, "a", *header),
        (901, "a", *header),
        (902, "b", *CONTROL_VALUES),
    ]
    expected = [(900, "a", "empty"), (901, "a", "empty")]
    for run, (verdict, cells) in enumerate(cases):
        for offset, record in {0: header, 3: cells, 4: CONTROL_VALUES}.items():
            records.append((10 * run + offset, "a", *record))
        expected.append((10 * run, "a", verdict))
    assert_rows(
        check_control_rows(table(records, EXPORT_RECORDS), codebook, SAMPLE_KEY),
        expected,
    )


def test_control_row_check_on_full_archive(spark, medium_dir):
    records_by_file = defaultdict(list)
    for record_id, file_name, *cells in run_sql(
        "FROM user_exports ORDER BY record_id", medium_dir
    )[1]:
        records_by_file[file_name].append((record_id, tuple(cells)))
    next_cells_by_header_id = {
        record_id: next_record and next_record[1]
        for records in records_by_file.values()
        for (record_id, cells), next_record in zip_longest(records, records[1:])
        if cells[0] == "id"
    }
    verdicts = exports.exports_control_row_check(spark, medium_dir).collect()
    assert sorted(row.record_id for row in verdicts) == sorted(next_cells_by_header_id)
    assert len({row.verdict for row in verdicts}) == 5
    for record_id, _, verdict in verdicts:
        cells = next_cells_by_header_id[record_id]
        assert (verdict == "empty") == (cells is None or cells[0] == "id")
        assert (verdict == "plain") == (cells == CONTROL_VALUES)
        assert verdict != "encrypted" or all(
            has_valid_signature(cell, SAMPLE_KEY) for cell in cells
        )


def test_encrypted_actor_columns_round_trip(spark, odd_dir):
    result = exports.encrypt_columns(spark, odd_dir)
    _, expected = run_sql(
        """SELECT actor_id, coalesce(name, 'None') AS text, coalesce(birth_date::VARCHAR, 'None'),
                  coalesce(country, 'None'), (4 * ceil((73 + 16 * (strlen(text) // 16)) / 3))::INT
           FROM actors""",
        odd_dir,
    )
    assert_rows(
        result.drop("name_token", "birth_date_token", "country_token"), expected
    )
    tokens = {token for row in result.collect() for token in row[1:4]}
    assert len(tokens) == 3 * len(expected) and all(
        has_valid_signature(t, SAMPLE_KEY) for t in tokens
    )


def test_aes_call_count_is_independent_of_column_count(spark, medium_dir, capsys):
    records_df = read_table(spark, medium_dir, "user_exports")

    def count_aes_calls(operator, columns):
        operator(records_df, columns, SAMPLE_KEY).explain()
        return len(re.findall("aes(?:En|De)crypt", capsys.readouterr().out))

    # One batched call for all short cells in a row, plus a fallback used only for long cells.
    for operator in (encrypt_columns, decrypt_columns):
        assert (
            count_aes_calls(operator, CELL_COLUMNS)
            == count_aes_calls(operator, ["id"])
            == 2
        )


def test_batch_and_per_cell_encryption_are_interchangeable(table):
    texts = [
        None,
        "",
        "a",
        "a",
        "ё\r\n",
        *("x" * size for size in (16, 111, 112, 5_000)),
    ]
    rows = [(a, b, "last") for a in texts for b in texts]
    plain_df = table(rows, "a string, b string, c string")
    encrypted_df = encrypt_columns(plain_df, plain_df.columns, SAMPLE_KEY)
    per_cell_df = encrypted_df.select(
        *(SAMPLE_KEY.decrypt(F.col(name)) for name in plain_df.columns)
    )
    assert_rows(per_cell_df, [tuple(map(str, row)) for row in rows])

    a, b, c = (SAMPLE_KEY.encrypt(F.col(name)) for name in plain_df.columns)
    wrapped = F.concat(F.lit("b'"), b, F.lit("'"))
    valid_df = table(
        collect_rows(plain_df.select(a, wrapped, c)), "a string, b string, c string"
    )
    assert_rows(decrypt_columns(valid_df, plain_df.columns, SAMPLE_KEY), rows)
    # These tokens are intentionally invalid.
    for invalid_token in (
        F.substring("a", 1, 96),
        F.lit("text"),
        NEXT_SAMPLE_KEY.encrypt(F.lit("a")),
    ):
        decrypted_df = decrypt_columns(
            valid_df.withColumn("a", invalid_token), plain_df.columns, SAMPLE_KEY
        )
        assert_rows(decrypted_df, [(None, *row[1:]) for row in rows])
    assert_rows(
        decrypt_columns(encrypt_columns(plain_df, [], SAMPLE_KEY), [], SAMPLE_KEY), rows
    )
    assert_rows(decrypt_columns(valid_df.limit(0), plain_df.columns, SAMPLE_KEY), [])


def test_invalid_records_are_quarantined_with_raw_values(table, tmp_path):
    invalid_row = (2, "a.csv", " 2 ", "B", None, None, "old", "much", None)
    records_df = table(
        [(0, "a.csv", *CELL_COLUMNS), (1, "a.csv", *CONTROL_VALUES), invalid_row],
        EXPORT_RECORDS,
    )
    snapshot = recovery.ingest_exports(records_df, str(tmp_path))
    assert collect_rows(snapshot["users"]) == [(1, *CONTROL_ROW.values())]
    assert collect_rows(snapshot["quarantine"].drop("user")) == [(*invalid_row, "age")]
