"""Tests for WARC round trips, gzip member offsets and corrupt files. All data is synthetic."""

import gzip
import hashlib
import random
from datetime import datetime
from pathlib import Path

import pytest

from tallymill.llm import queries, warc_archives
from tallymill.llm.warc_archives import normalise_archives, read_index, read_records
from tallymill.llm.warc_writer import write_pages
from tests.comparison import assert_matches_sql, assert_rows, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id, block, warc_type="resource"):
    header = f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    make_warc_record(99, b"nested"),
    random.Random(1).randbytes(2_500_000),
    b"\r\n\r\nlast",
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


@pytest.fixture
def folders(tmp_path):
    input_dir = tmp_path / "in put%20"
    input_dir.mkdir()
    return input_dir, tmp_path / "out put%20"


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_pages_round_trip_with_revisits(spark, data_dir):
    at_limit = "é" * 50
    below_limit = "x" * 99
    nested_record = make_warc_record(1, b"\0\n").decode()
    responses = [
        (1, None),
        (2, ""),
        (3, below_limit),
        (4, below_limit),
        (5, nested_record),
        (6, "long " * 900_000),
    ]
    responses += [(10, at_limit), (10, at_limit), (None, at_limit)]
    revisits = [(page_id, at_limit) for page_id in [*range(40, 10, -1), 11]]
    urls = [None, "https://a.example/ x\r\nWARC-Type: revisit", "https://ü.example/"]
    pages = [(n, urls[(n or 0) % 3], html, "old") for n, html in revisits + responses]

    def make_expected_row(page_id, html, *record_fields):
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    expected = [make_expected_row(*page, "response", None) for page in responses]
    expected += [make_expected_row(*page, "revisit", 10) for page in revisits]
    input_dir = data_dir(pages=(pages, f"{PAGES_SCHEMA}, digest string"))
    archived_df = queries.archived_pages(spark, input_dir)
    assert_rows(archived_df, expected)
    assert_matches_sql(archived_df, queries.ARCHIVED_PAGES_SQL, input_dir)


def test_revisit_references_original_response_and_has_no_payload(
    spark, table, tmp_path
):
    pages_df = table(
        [(n, f"https://a.example/{n}", "p" * 100) for n in (2, 1)], PAGES_SCHEMA
    )
    write_pages(pages_df, str(tmp_path / "whole"), datetime(2024, 3, 10, 2, 30))
    normalise_archives(spark, str(tmp_path / "whole"), str(tmp_path / "members"))
    records_df = read_records(read_index(spark, str(tmp_path / "members")))
    revisit, response = records_df.orderBy("payload").collect()
    assert (revisit.payload, response.payload) == (b"", b"p" * 100)
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert revisit.fields["warc-refers-to-target-uri"] == "https://a.example/1"
    assert response.fields["warc-date"] == "2024-03-10T02:30:00Z"


@pytest.mark.parametrize(
    "packed",
    [
        gzip.compress(b"".join(RECORDS), 1),
        b"".join(gzip.compress(r + b"\n", 1) for r in RECORDS),
    ],
    ids=["one stream", "members with stray line ends"],
)
def test_each_record_becomes_gzip_member_at_indexed_offset(spark, folders, packed):
    input_dir, output_dir = folders
    (input_dir / "crawl.warc.gz").write_bytes(packed)
    status_df = normalise_archives(spark, str(input_dir), str(output_dir))
    assert collect_rows(status_df.select("n_records", "error")) == [(4, None)]

    index_df = read_index(spark, str(output_dir))
    (archive,) = [path.read_bytes() for path in output_dir.glob("*.warc.gz")]
    members = [
        archive[row.offset :][: row.length]
        for row in index_df.orderBy("offset").collect()
    ]
    assert (
        list(map(gzip.decompress, members)) == RECORDS and b"".join(members) == archive
    )
    assert [
        row.payload for row in read_records(index_df).orderBy("offset").collect()
    ] == BLOCKS
    record_df = read_records(index_df.filter("record_id = '<urn:test:3>'"))
    assert collect_rows(record_df.select("http_fields", "payload")) == [
        (None, BLOCKS[3])
    ]


def test_reports_corrupt_files_and_still_processes_valid_ones(spark, folders):
    input_dir, output_dir = folders
    # These files are corrupted on purpose.
    corrupt_files = {
        "cut": gzip.compress(b"".join(RECORDS), 1)[:-2_000],
        "short": gzip.compress(RECORDS[1][:-20]),
        "foreign": gzip.compress(b"no archive"),
        "endless": gzip.compress(b"WARC/1.1\r\nContent-Length: 1"),
        "unpacked": RECORDS[0],
    }
    for name, content in {**corrupt_files, "sound": gzip.compress(RECORDS[0])}.items():
        (input_dir / name).write_bytes(content)
    failed_df = normalise_archives(spark, str(input_dir), str(output_dir)).filter(
        "error IS NOT NULL"
    )
    assert {
        Path(row.source).name for row in failed_df.collect()
    } == corrupt_files.keys()
    assert [path.name[:5] for path in output_dir.iterdir()] == ["sound", "sound"]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(input_dir), str(output_dir))


def test_copy_archive_is_idempotent_on_task_retry(tmp_path):
    (tmp_path / "a").write_bytes(gzip.compress(RECORDS[1]))
    for _ in range(2):
        warc_archives._copy_archive(f"file:{tmp_path}/a", f"file:{tmp_path}/b", level=1)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b", "b.idx"]
    assert gzip.decompress((tmp_path / "b").read_bytes()) == RECORDS[1]
