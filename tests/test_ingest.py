"""Test CSV ingestion under schema drift. All data, including the corrupt records, is synthetic."""

import csv
import gzip
import io
import math
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tallymill.functions.parsing import parser_for
from tallymill.jobs.ingest import DeliveryRejectedError, ingest_csv
from tallymill.sources.csv_checks import ValidatedCsv, ExpectedSchema
from tests.comparison import assert_rows
from tests.test_csv_records import (
    CSV_FRAGMENTS,
    get_query_plan,
    parse_reference_records,
)

SCHEMA = {"id": "int", "the.text": "string", "price": "decimal(6,2)"}
EXPECTED_SCHEMA = ExpectedSchema(SCHEMA, required=["id"], aliases={"Cost": "price"})
HEADER_VARIANTS = {
    "id": ["id", " ID"],
    "the.text": ["The.Text"],
    "price": ["price", "cost "],
    "x": [""],
}
CONVERSIONS = {
    "tinyint": {" -7 ": -7, "128": None, "1.0": None, "١": None, "1\n": None},
    "decimal(4,2)": {"1.500": Decimal("1.5"), "-.5": Decimal("-0.5"), "7.": Decimal(7)}
    | dict.fromkeys(["1.005", "100", "1e1", ".", "-", "1,5"]),
    "double": {"1e3": 1000.0, "-inf": -math.inf, " 2 ": 2.0, "1d": None, "0x10": None},
    "boolean": {"TRUE": True, "false": False, "y": None, "1": None},
    "date": {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-02": None},
    "timestamp_ntz": {
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30Z": None,
    },
}


def with_base_name(df):
    return df.withColumn("path", F.substring_index("path", "/", -1))


def make_random_csv(rng):
    """Return random CSV text and its canonical column names in file order."""
    columns = ["id", *rng.sample(["the.text", "price", "x"], rng.randint(0, 3))]
    rng.shuffle(columns)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(rng.choice(HEADER_VARIANTS[name]) for name in columns)
    for row_id in range(rng.choice([0, 5, 300])):
        cells = {
            "id": rng.choice([row_id] * 9 + ["", "1.5", 2**31]),
            "price": rng.choice(["", "3", "0.25", "-12.50"] * 3 + ["1.005", "n/a"]),
        }
        row = [
            cells.get(name, "".join(rng.choices(CSV_FRAGMENTS, k=4)))
            for name in columns
        ]
        writer.writerow(rng.choice([row] * 18 + [row[:-1], [*row, ""]]))
    return buffer.getvalue(), columns


def validate_in_python(columns, cells):
    """Return a record's validation error (None if valid), followed by its parsed values."""
    row = dict(zip(columns, cells, strict=False))
    if len(cells) != len(columns):
        error = "too few cells" if len(cells) < len(columns) else "too many cells"
    elif not row["id"]:
        error = "id is empty"
    elif not row["id"].isdigit() or int(row["id"]) >= 2**31:
        error = "id is no int"
    elif not re.fullmatch(r"(-?\d+(\.\d\d)?)?", price := row.get("price", "")):
        error = "price is no decimal(6,2)"
    else:
        return (
            None,
            int(row["id"]),
            row.get("the.text") or None,
            Decimal(price) if price else None,
        )
    return error, None, None, None


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def ingest(spark, delivery, tmp_path):
    return lambda *limits: ingest_csv(
        spark, str(delivery), EXPECTED_SCHEMA, f"{tmp_path}/out", *limits
    )


@pytest.mark.parametrize("kind", CONVERSIONS)
def test_parsers_return_null_for_lossy_or_ambiguous_values(table, kind):
    raw_df = table([(text,) for text in CONVERSIONS[kind]], "text string")
    parsed_df = raw_df.withColumn("value", parser_for(kind)(F.col("text")))
    assert_rows(parsed_df, list(CONVERSIONS[kind].items()))


@pytest.mark.usefixtures("small_splits", "as_if_large")
def test_random_schemas_and_corrupt_records_match_python_reference(
    delivery, ingest, losses
):
    rng, expected_records, expected_counts = random.Random(1), [], []
    for name in (f"part {i}%.csv" for i in range(20)):
        text, columns = make_random_csv(rng)
        (delivery / name).write_bytes(text.encode())
        file_records = [
            (name, record_no - 1, line_no, *validate_in_python(columns, cells))
            for record_no, line_no, cells in parse_reference_records(text)[1:]
        ]
        rejected_count = sum(bool(row[3]) for row in file_records)
        expected_records += file_records
        expected_counts.append(
            (
                name,
                len(file_records),
                len(file_records) - rejected_count,
                rejected_count,
            )
        )
    result = ingest(1)
    assert_rows(
        with_base_name(result["records"]).drop("outcome", "record"), expected_records
    )
    assert_rows(
        with_base_name(result["files"]).select("path", "records", "stored", "rejected"),
        expected_counts,
    )
    assert len({row[3] for row in expected_records}) == 6 and losses


def test_reports_invalid_files_and_loads_valid_ones(delivery, ingest):
    (delivery / "day=1").mkdir()
    for name, content in {
        "day=1/packed.csv.gz": gzip.compress(b'\xef\xbb\xbfid,x\n1,"a\nb"\n2,"a"b\n'),
        "empty": b"",
        "blank": b"\n\n",
        "garbled": b"id\n\xff\n",
        "unclosed": b'id\n"1\n',
        "headless": b"1,2\n",
        "keyless": b"price\n1\n",
        "twice": b"id,price,cost\n1,2,3\n",
    }.items():
        (delivery / name).write_bytes(content)
    with pytest.raises(DeliveryRejectedError, match="5 files cannot be read"):
        ingest(1, 4)
    result = ingest(1, 5)
    assert_rows(
        result["records"].select("line_no", "outcome", "problem", "record", "id"),
        [
            (2, "stored", None, None, 1),
            (4, "rejected", "text after a closing quote", '2,"a"b', None),
        ],
    )
    assert_rows(
        with_base_name(result["files"]).drop("records", "stored", "rejected"),
        [
            ("packed.csv.gz", ["the.text", "price"], ["x"], None),
            ("blank", None, None, None),
            ("garbled", None, None, "it is not UTF-8 text"),
            ("unclosed", None, None, "it ends inside a quoted cell"),
            (
                "headless",
                list(SCHEMA),
                ["1", "2"],
                "its header names none of the columns",
            ),
            ("keyless", ["id", "the.text"], [], "its header lacks id"),
            ("twice", ["the.text"], [], "its header repeats price"),
        ],
    )


def test_detects_record_count_change_between_passes(delivery, ingest, monkeypatch):
    original_records = ValidatedCsv.records

    def modify_file_then_read(validated_csv):
        (delivery / "a.csv").write_text("id\n123\n")
        return original_records(validated_csv)

    (delivery / "a.csv").write_text("id\n1\n2\n")
    monkeypatch.setattr(ValidatedCsv, "records", modify_file_then_read)
    with pytest.raises(DeliveryRejectedError, match="changed meanwhile"):
        ingest()


def test_empty_input_directory_produces_empty_tables(ingest):
    result = ingest()
    assert result["records"].isEmpty() and result["files"].isEmpty()


def test_mixed_schemas_use_single_scan_without_shuffle(spark, delivery, capsys):
    for i, header in enumerate(["id,price", "cost,id", "x,ID"]):
        (delivery / f"{i}.csv").write_text(f"{header}\n1,2\n")
    plan = get_query_plan(
        ValidatedCsv(spark, str(delivery), EXPECTED_SCHEMA).records(), capsys
    )
    assert plan.count("FileScan") == 1 and not re.search(r"\bExchange\b", plan)


@pytest.mark.parametrize(
    "arguments",
    [
        ({},),
        ({"Outcome": "string"},),
        ({"a": "array<int>"},),
        ({"a": "int"}, ["b"]),
        ({"a": "int", "b": "int"}, [], {"B": "a"}),
    ],
)
def test_invalid_expected_schema_raises_on_construction(arguments):
    with pytest.raises(ValueError):
        ExpectedSchema(*arguments)
