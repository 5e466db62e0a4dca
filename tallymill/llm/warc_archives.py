"""Make WARC files seekable and read them in parallel.

A file compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once, rewrites each record as a separate gzip member, and
stores the member offsets in a sidecar index. The copy is still a valid ``.warc.gz`` file, but
supports random access to any record from any task.

Tasks open files through Arrow file systems, so folders must also be accessible to Arrow.
"""

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.tasks import Batches, Columns, columns_of, map_batches
from tallymill.llm.warc_records import (
    CorruptArchiveError,
    split_message,
    stream_records,
)
from tallymill.runtime import filesystem
from tallymill.runtime.session import task_count
from tallymill.runtime.workspace import stored

INDEX_SUFFIX = ".idx"
COMPRESSION_LEVEL = 4
SPAN_BYTES = 1 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_OUTPUT_BYTES = 4 << 20
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = """
    archive string, offset long, fields map<string, string>, http_fields map<string, string>,
    payload binary
"""


def normalise_archives(
    spark: SparkSession, source_path: str, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Write seekable, indexed copies of the gzipped WARC files in a folder or glob to ``folder``.

    Returns ``source``, ``archive``, ``n_records`` and ``error`` per file. Record bytes and order
    are preserved, and records of any size are streamed in chunks. A corrupt file is reported in
    ``error`` and skipped without failing the others. ``folder`` must be new or empty. Each copy is
    renamed to a deterministic name only once complete, so task retries are idempotent.
    """
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)

    def copy_files(batches: Batches) -> Iterator[Columns]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            archive = filesystem.join(folder, _archive_name(source))
            try:
                result = (archive, _copy_archive(source, archive, level), None)
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                result = (None, 0, str(error))
            yield columns_of([(source, *result)])

    files = spark.read.format("binaryFile").load(source_path).select("path")
    schema = "source string, archive string, n_records long, error string"
    return stored(map_batches(files, copy_files, schema), "normalised-archives")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in ``folder``, with one row per record.

    Returns ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.
    """
    folder = filesystem.qualify_path(spark, folder)
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    archive_name = F.regexp_replace(
        "_metadata.file_name", f"{re.escape(INDEX_SUFFIX)}$", ""
    )
    archive = F.concat(F.lit(f"{folder}/"), archive_name).alias("archive")
    return reader.json(filesystem.escape_glob(folder), mode="FAILFAST").select(
        archive, "*"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in ``index``. Filter the index first to fetch a subset.

    Returns ``archive``, ``offset``, the WARC headers in ``fields``, any HTTP headers in
    ``http_fields`` (both keyed by lowercase name), and the raw ``payload``. Records that start in
    the same ``SPAN_BYTES`` range of a file are fetched together, so a large file is split across
    many tasks.
    """
    spans = (
        index.select(
            "archive", "offset", "length", F.expr(f"offset DIV {SPAN_BYTES} AS span")
        )
        .repartition(task_count(index.sparkSession), "archive", "span")
        .groupBy("archive", "span")
        .agg(F.array_sort(F.collect_set(F.array("offset", "length"))).alias("members"))
    )

    def fetch_records(batches: Batches) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for span in (span for batch in batches for span in batch.to_pylist()):
            for offset, record in _decompress_members(span["archive"], span["members"]):
                rows.append((span["archive"], offset, *_parse_record(record)))
                buffered_bytes += len(record)
                if buffered_bytes > _OUTPUT_BYTES:
                    yield columns_of(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield columns_of(rows)

    return map_batches(spans, fetch_records, _RECORD_SCHEMA)


def _copy_archive(source: str, archive: str, level: int) -> int:
    fs, path = _resolve_uri(source)
    record_count = offset = 0
    # The index is committed last, so its presence means the archive is complete.
    with (
        fs.open_input_stream(path, compression=None) as source_file,
        _atomic_write(archive + INDEX_SUFFIX) as index_file,
        _atomic_write(archive) as archive_file,
    ):
        for fields, chunks in stream_records(
            gzip.GzipFile(fileobj=source_file, mode="rb")
        ):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            length = sum(
                archive_file.write(compressor.compress(chunk)) for chunk in chunks
            )
            length += archive_file.write(compressor.flush())
            entry = {
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index_file.write(f"{json.dumps(entry)}\n".encode())
            record_count, offset = record_count + 1, offset + length
    return record_count


def _decompress_members(
    archive: str, members: list[list[int]]
) -> Iterator[tuple[int, bytes]]:
    fs, path = _resolve_uri(archive)
    start, end = members[0][0], sum(members[-1])
    with fs.open_input_file(path) as file:
        span = memoryview(file.read_at(end - start, start))
    for offset, length in members:
        yield offset, zlib.decompress(span[offset - start :][:length], _GZIP_WBITS)


def _parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str] | None, bytes]:
    fields, body = split_message(record)
    block = body[: int(fields["content-length"])]
    if fields.get("content-type", "").lower().startswith("application/http"):
        return fields, *split_message(block)
    return fields, None, block


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file that is renamed to ``uri`` on success and deleted on failure."""
    fs, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop URI, percent-encoding it as Arrow expects."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _archive_name(source: str) -> str:
    """Build a sanitised file name that is unique even if sources share a base name."""
    stem = re.sub(r"[^A-Za-z0-9-]", "-", source.rpartition("/")[2].partition(".")[0])[
        :100
    ]
    return f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
