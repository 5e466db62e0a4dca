"""Test the parallel CSV reader against Python's ``csv`` module. All data is synthetic."""

import csv
import gzip
import io
import math
import random
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig

from tallymill import schemas
from tallymill.functions.csv_text import parse_record, split_cells
from tallymill.jobs.table_loads import load_csv
from tallymill.operators import joins
from tallymill.sources import csv_outline, csv_records
from tallymill.sources.csv_files import csv_scan
from tallymill.sources.csv_records import CsvFiles
from tests.comparison import assert_rows, collect_rows, run_sql

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    ',"',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "ёж",
    "😀",
    " ",
    "\\",
]


@pytest.fixture
def split_at(spark):
    yield lambda size: spark.conf.set(SPLIT_SETTING, size)
    spark.conf.unset(SPLIT_SETTING)


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the DataFrames of lines that are shuffled to reassemble records."""
    captured_dfs = []
    join_lines = csv_records._join_lines

    def spy_join_lines(lines, tasks):
        captured_dfs.append(lines)
        return join_lines(lines, tasks)

    monkeypatch.setattr(csv_records, "_join_lines", spy_join_lines)
    return captured_dfs


@pytest.fixture
def pin(monkeypatch):
    """Make sessions ignore changes to selected config keys, as a managed platform might."""

    def pin_settings(*suffixes):
        original_set = RuntimeConfig.set

        def set_unless_pinned(conf, name, value):
            if not name.endswith(suffixes):
                original_set(conf, name, value)

        monkeypatch.setattr(RuntimeConfig, "set", set_unless_pinned)

    return pin_settings


def parse_reference_records(text):
    """Return the record number, starting line number and cells of each non-blank record."""
    lines = io.StringIO(text, newline="").readlines()
    reader = csv.reader(lines)
    records = []
    lines_read = 0
    for cells in reader:
        if cells:
            records.append(
                (len(records) + 1, "".join(lines[:lines_read]).count("\n") + 1, cells)
            )
        lines_read = reader.line_num
    return records


def has_unclosed_quote(text):
    return parse_reference_records(f"{text}\nend")[-1][2] != ["end"]


def select_records(files):
    records = files.with_paths(
        files.records([file for file in files.files if not file.fault])
    )
    file_name = F.substring_index("path", "/", -1)
    cells = split_cells(F.col("record"))
    return records.select(file_name, "record_no", "line_no", cells)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("size", "count"), [(1, 4), (2, 8), (5, 20), (17, 50), (10**6, 150)]
)
def test_random_files_match_python_csv(
    spark, tmp_path, split_at, monkeypatch, size, count
):
    monkeypatch.setattr(csv_outline, "STRETCH_LINES", 3)
    rng = random.Random(size)
    texts = {
        f"{n}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 50)))
        for n in range(count)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    split_at(size)
    files = CsvFiles(spark, [str(tmp_path)])
    malformed_names = {name for name, text in texts.items() if has_unclosed_quote(text)}
    assert {
        file.path.rpartition("/")[2] for file in files.files if file.fault
    } == malformed_names
    valid_names = texts.keys() - malformed_names
    expected = [
        (name, *record)
        for name in valid_names
        for record in parse_reference_records(texts[name])
    ]
    assert expected
    assert_rows(select_records(files), expected)


@pytest.mark.parametrize(
    ("size", "count", "width"), [(3, 8, 1), (12, 40, 2), (10**6, 120, 3)]
)
def test_width_hint_does_not_affect_records(
    spark, tmp_path, split_at, monkeypatch, size, count, width
):
    monkeypatch.setattr(csv_outline, "STRETCH_LINES", 3)
    monkeypatch.setattr(
        joins, "BROADCAST_LIST_BYTES", width % 2 * joins.BROADCAST_LIST_BYTES
    )
    rng = random.Random(size)
    fragments = [*CSV_FRAGMENTS, *["a,b,c\n", 'a,"b\n\nb",c\n'] * 4]
    samples = (
        "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(count)
    )
    texts = {
        f"{n}.csv": text + '"' * has_unclosed_quote(text)
        for n, text in enumerate(samples)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    split_at(size)
    files = CsvFiles(spark, [str(tmp_path)], width=width).readable()
    assert {s.foreseen for f in files.files if not f.simple for s in f.splits} == {
        True,
        False,
    }
    expected = [
        (name, *record)
        for name, text in texts.items()
        for record in parse_reference_records(text)
    ]
    assert_rows(select_records(files), expected)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_shuffles_only_multiline_records_and_mispredicted_splits(
    spark, tmp_path, split_at, shuffled, end
):
    single_line = f'1,a,b{end}2,"a,""b""",{end}3,5" disk,b{end}' * 10
    multiline = f'4,"a{end}{end}b, ""c""{end}d,e",f{end}5,"a{end}","b{end}c"{end}'
    ambiguous = f'6,"a{end}7,looks like,a record{end}",b{end}'
    texts = {
        "usual": (single_line + multiline) * 6,
        "odd": single_line * 3 + ambiguous + single_line * 3,
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    split_at(250)
    files = CsvFiles(spark, [str(tmp_path)], width=3)
    expected = [
        (name, *record)
        for name, text in texts.items()
        for record in parse_reference_records(text)
    ]
    assert_rows(select_records(files), expected)
    assert [
        sum(not split.foreseen for split in file.splits) for file in files.files
    ] == [1, 0]
    counts = dict(
        shuffled[-1].groupBy(F.substring_index("path", "/", -1)).count().collect()
    )
    assert counts["usual"] == 6 * multiline.count("\n") and counts[
        "odd"
    ] < single_line.count("\n")


def test_pinned_split_sizes_do_not_affect_records(spark, tmp_path, pin):
    contents = ["a,b\n1,2\n3,4\n", "a,b\n5,6\n", 'a,b\n"7\n8",9\n'] * 3
    texts = {f"{index}.csv": text for index, text in enumerate(contents)}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    pin("maxPartitionBytes", "openCostInBytes")
    expected = [
        (name, *record)
        for name, text in texts.items()
        for record in parse_reference_records(text)
    ]
    assert_rows(select_records(CsvFiles(spark, [str(tmp_path)], width=2)), expected)


def test_splits_sharing_a_task_raise_instead_of_misnumbering_records(
    spark, tmp_path, pin
):
    for index in range(9):
        (tmp_path / f"{index}.csv").write_text("a\n1\n")
    pin("maxPartitionBytes", "openCostInBytes", "minPartitionNum")
    with pytest.raises(RuntimeError, match="share a task"):
        CsvFiles(spark, [str(tmp_path)])


def test_parse_record_matches_python_csv_without_field_size_limit():
    rng = random.Random(1)
    texts = ("".join(rng.choices('"",a ', k=rng.randint(1, 12))) for _ in range(2_000))
    assert all(
        parse_record(t) == parse_reference_records(t)[0][2]
        for t in texts
        if not has_unclosed_quote(t)
    )
    assert parse_record(f'"a\n",{"b" * 200_000}') == ["a\n", "b" * 200_000]


def test_growing_file_is_read_up_to_last_complete_record(spark, tmp_path, split_at):
    records = ['\ufeff"a\nb",c\r\n', "\r\n", '5" ёж,"€""\r\n😀"\n', '"",7"\r\n']
    content, expected = "".join(records).encode(), []
    end_offsets = [
        len("".join(records[:count]).encode()) for count in range(len(records) + 1)
    ]
    for length in range(len(content) + 1):
        (tmp_path / str(length)).write_bytes(content[:length])
        complete_text = content[
            : max(end for end in end_offsets if end <= length)
        ].decode("utf-8-sig")
        expected += [
            (str(length), *record) for record in parse_reference_records(complete_text)
        ]
    split_at(16)
    files = CsvFiles(spark, [str(tmp_path)], growing=True).readable()
    assert_rows(select_records(files), expected)
    complete_lengths = {
        int(file.path.rpartition("/")[2]) for file in files.files if not file.unfinished
    }
    assert complete_lengths == set(end_offsets[1:])


def test_records_are_stable_when_config_changes_or_file_grows_between_passes(
    spark, tmp_path, split_at, monkeypatch
):
    texts = {"lines": "a,b\n" * 50, "cells": 'a,"b\n\nc"\n' * 50}
    for name, text in texts.items():
        (tmp_path / name).write_text(text + "half")
    split_at(64)
    files = CsvFiles(spark, [str(tmp_path)], growing=True)
    split_at(101)
    monkeypatch.setattr(joins, "BROADCAST_LIST_BYTES", 0)
    for name, text in texts.items():
        (tmp_path / name).write_text(text + "half,done\n" + text)
    expected = [
        (name, *record)
        for name, text in texts.items()
        for record in parse_reference_records(text)
    ]
    assert_rows(select_records(files), expected)


def test_shuffles_only_multiline_files_and_only_once(spark, tmp_path, capsys):
    (tmp_path / "simple").write_text('id,size\n1,5" old\nid,size\n"2,",7"\n')
    plan = get_query_plan(CsvFiles(spark, [str(tmp_path)]).records(), capsys)
    assert plan.count("FileScan") == 1 and not re.search(r"\bExchange", plan)
    (tmp_path / "intricate.gz").write_bytes(gzip.compress(b'id,size\n1,"5\n"'))
    files = CsvFiles(spark, [str(tmp_path)], growing=True)
    assert [(file.records, file.simple) for file in files.files] == [
        (2, False),
        (4, True),
    ]
    plan = get_query_plan(files.records(), capsys)
    assert plan.count("FileScan") == 2 and len(re.findall(r"\bExchange", plan)) == 1


@pytest.mark.parametrize(
    ("line_end", "size"), [("\n", 2_000), ("\r\n", 2_000), ("\r\n", 10**8)]
)
def test_single_file_scan_is_independent_of_task_count(
    spark, tmp_path, odd_dir, split_at, line_end, size
):
    header, books = run_sql("FROM books", odd_dir)
    books = [(n, f'{title}\r\n{n},"x"\n' * (n % 4), *rest) for n, title, *rest in books]
    with open(tmp_path / "books.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NOTNULL)
        writer.writerows([header, *books])
    split_at(size)
    scanned_df = csv_scan(spark, str(tmp_path), schemas.BOOKS)
    assert_rows(scanned_df, books)
    num_splits = math.ceil((tmp_path / "books.csv").stat().st_size / size)
    # One task per split for single-line records, plus up to three to reassemble multiline records.
    assert scanned_df.rdd.getNumPartitions() == num_splits + min(num_splits, 3)
    assert scanned_df.select(F.spark_partition_id()).distinct().count() > num_splits


def test_large_file_without_multiline_records_is_partitioned_without_shuffle(
    spark, tmp_path, split_at, capsys
):
    rows = [(n, ['5" disk', "a,b", '"', " # ", "\\"][n % 5]) for n in range(1_000)]
    with open(tmp_path / "authors.csv", "w", newline="") as file:
        csv.writer(file).writerows([schemas.AUTHORS, *rows])
    split_at(1_000)
    scanned_df = csv_scan(spark, str(tmp_path), schemas.AUTHORS)
    assert_rows(scanned_df, rows)
    assert scanned_df.rdd.getNumPartitions() > 10 and "Exchange" not in get_query_plan(
        scanned_df, capsys
    )


@pytest.mark.parametrize(
    "last_cell", ["a", '"a\nb"'], ids=["lines", "line breaks in cells"]
)
def test_partition_size_is_bounded_regardless_of_core_count(spark, tmp_path, last_cell):
    record = f"{'x' * 10_000},{last_cell}"
    count = 7_000
    (tmp_path / "large.csv").write_text(f"{record}\n" * count)
    records = (
        CsvFiles(spark, [str(tmp_path)])
        .records()
        .withColumn("task", F.spark_partition_id())
    )
    intact_df = records.filter(F.col("record") == record)
    partitions = dict(
        intact_df.groupBy("task").agg(F.collect_list("record_no")).collect()
    ).values()
    assert sorted(
        record_no for partition in partitions for record_no in partition
    ) == list(range(1, count + 1))
    assert max(map(len, partitions)) * len(record) < 17_000_000


def test_multiline_files_are_distributed_evenly_when_interleaved_with_other_files(
    spark, tmp_path
):
    for index in range(9):
        (tmp_path / f"{index}.csv").write_text("a\n" if index % 3 else '"a\nb"\n')
    records = (
        CsvFiles(spark, [str(tmp_path)])
        .records()
        .select("record", F.spark_partition_id())
    )
    partition_ids = [
        partition_id for record, partition_id in records.collect() if record != "a"
    ]
    assert len(partition_ids) == len(set(partition_ids)) == 3


def test_scan_accepts_unnamed_column_but_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",name,author_id\n0,Ann,7\n")
    assert_rows(csv_scan(spark, str(tmp_path), schemas.AUTHORS), [(7, "Ann")])
    (tmp_path / "b.csv").write_text(",author_id,name\n0,7,8\n")
    with pytest.raises(ValueError, match="headers of these files differ"):
        csv_scan(spark, str(tmp_path), schemas.AUTHORS)


def test_scan_preserves_partition_columns(spark, tmp_path):
    (tmp_path / "author_id=7").mkdir()
    (tmp_path / "author_id=7" / "a.csv").write_bytes(b"name\r\nAnn\r\n")
    assert_rows(csv_scan(spark, str(tmp_path), schemas.AUTHORS), [(7, "Ann")])


def test_load_infers_schema_and_tracks_source_line_numbers(spark, tmp_path, split_at):
    input_path = tmp_path / "in 1.csv"
    output_path = str(tmp_path / "out")
    cell = "x\nn,a.b,day\r" * 300
    input_path.write_bytes(f'n,a.b,day\n1,"{cell}",2024-02-29\n\n2.5, 7" ,\n'.encode())
    split_at(1_000)
    loaded_df = load_csv(spark, str(input_path), output_path)["rows"]
    assert loaded_df.columns == ["file_name", "record_no", "line_no", "n", "a.b", "day"]
    assert sorted(collect_rows(loaded_df)) == [
        ("in 1.csv", 1, 2, 1.0, cell, date(2024, 2, 29)),
        ("in 1.csv", 2, 304, 2.5, ' 7" ', None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b'a,b\n1,"never closed\n2,3\n', "ends inside a quoted cell"),
        (b"a,b\n1,\xd1", "not UTF-8"),
        (b"a,A\n1,2\n", "repeats a name"),
        (b'a,b\n"1\n",2\n3\n', "line 4 of .* does not have 2 cells"),
    ],
)
def test_load_reports_malformed_input_and_writes_nothing(
    spark, tmp_path, content, complaint
):
    # These files are intentionally corrupted.
    (tmp_path / "in.csv").write_bytes(content)
    with pytest.raises((ValueError, PySparkException), match=complaint):
        load_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
