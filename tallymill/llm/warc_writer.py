"""Write web pages as WARC files, deduplicating payloads with revisit records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.warc_records import CRLF, RECORD_END
from tallymill.operators.joins import HotKeys
from tallymill.runtime.workspace import Workspace

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 100_000

# The profile that the WARC 1.1 standard defines for revisits with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Each file is a single gzip stream compressed for speed; use ``warc_archives.normalise_archives``
    to make it seekable. Among identical payloads of at least ``min_revisit_bytes``, the smallest
    page ID is written as a response and larger IDs as revisits of it. Rows with that same ID or a
    null ID are also responses. Null HTML becomes an empty payload and a null URL becomes
    ``about:blank``. ``captured_at`` is interpreted as UTC. Other columns are ignored regardless of
    name, and empty input produces no records. Each task holds a few copies of its largest page in
    memory.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select(
        "page_id",
        _sanitise_url(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id())
    can_revisit = F.isnotnull("page_id") & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    # Ineligible rows get evenly distributed join keys that match nothing, to avoid skew.
    keyed = records.withColumn(
        "content", F.when(can_revisit, records.digest).otherwise(records.record_id)
    )
    original = F.min(F.struct("page_id", "url", "record_id")).alias("original")
    groups = (
        keyed.filter(can_revisit)
        .groupBy("content")
        .agg(original, F.count("*").alias("copies"))
    )
    with Workspace(pages.sparkSession, "revisits") as workspace:
        # Payloads are only shuffled if the duplicates table is too large to broadcast.
        duplicates = workspace.store("repeated", groups.filter("copies > 1"))
        joined = HotKeys.from_counts(duplicates, "content", "copies").join(
            keyed, duplicates, "left"
        )
        options = {
            "maxRecordsPerFile": RECORDS_PER_FILE,
            "zlib.compress.level": "BEST_SPEED",
        }
        joined.select(_build_record(captured_at)).write.options(**options).text(
            folder, compression="gzip", lineSep=RECORD_END.decode()
        )


def _build_record(captured_at: datetime) -> Column:
    is_revisit = F.coalesce(F.col("page_id") > F.col("original.page_id"), F.lit(False))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    http_header = _head("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_head("WARC/1.1", warc_fields), http_header, body)


def _head(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header, including its terminating empty line. Null-valued fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF))


def _record_id() -> Column:
    """Derive a version 8 UUID from the record's content, so task retries produce the same IDs."""
    content_hash = F.sha2(F.concat_ws(" ", "page_id", "url", "digest"), 256)
    uuid_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(content_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _sanitise_url(url: Column) -> Column:
    for char in "\t\n\r ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url
