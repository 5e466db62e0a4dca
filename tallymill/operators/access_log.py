"""Parsing, reporting and masking for raw access logs stored as one ``line`` per row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import log_lines
from tallymill.functions.log_lines import (
    get_field,
    extract_request_method,
    split_fields,
)
from tallymill.functions.masking import Codebook
from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.parsing import matches_fully
from tallymill.operators.ranking import number_rows, top
from tallymill.runtime.workspace import materialize


@dataclass(frozen=True)
class ReportLabels:
    """Static labels used in the log report."""

    title: str = "Отчет о логе веб-сервера"
    requests: str = "Общее количество запросов:"
    addresses: str = "Количество уникальных IP-адресов:"
    methods: str = "Количество запросов по методам:"
    top_url: str = "Самый популярный URL:"


def log_fields(lines: DataFrame) -> DataFrame:
    """Add ``ip``, ``method`` and ``url`` by position, without validation; missing fields are ''."""
    fields = F.col("fields")
    return lines.withColumn("fields", split_fields(F.col("line"))).select(
        *lines.columns,
        get_field(fields, log_lines.IP).alias("ip"),
        extract_request_method(fields).alias("method"),
        get_field(fields, log_lines.URL).alias("url"),
    )


def log_request_count(log: DataFrame) -> DataFrame:
    """Return one row with the line count, including blank and malformed lines."""
    return log.agg(F.count("*").alias("total_requests"))


def log_unique_ips(log: DataFrame) -> DataFrame:
    """Return one row with the exact count of distinct IP addresses."""
    return log.agg(F.count_distinct("ip").alias("unique_ips"))


def log_method_counts(log: DataFrame) -> DataFrame:
    """Count log lines per HTTP method."""
    return log.groupBy("method").agg(F.count("*").alias("requests"))


def log_top_url(log: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most requested URLs, with query strings; break ties by descending URL."""
    return _top_urls(log.groupBy("url").agg(F.count("*").alias("requests")), k)


def log_report(log: DataFrame, labels: ReportLabels | None = None) -> DataFrame:
    """Render the four metrics above as numbered report lines, scanning the log once."""
    labels = labels or ReportLabels()
    counts = materialize(
        log.groupingSets([["ip"], ["method"], ["url"]], "ip", "method", "url").agg(
            F.count("*").alias("requests")
        )
    )

    def build_line(
        position: int, *parts: Column | str, sort_key: Column | str = ""
    ) -> Column:
        text = F.concat_ws(" ", *(F.lit(part).cast("string") for part in parts))
        sort_columns = F.lit(position).alias("place"), F.lit(sort_key).alias("key")
        return F.struct(*sort_columns, text.alias("line"))

    totals = counts.dropna(subset=["ip"]).agg(
        sum_or_zero("requests").alias("requests"), F.count("*").alias("addresses")
    )
    template_lines = F.array(
        build_line(1, labels.title),
        build_line(2, "=" * len(labels.title)),
        build_line(3, labels.requests, F.col("requests")),
        build_line(4, labels.addresses, F.col("addresses")),
        build_line(5, ""),
        build_line(6, labels.methods),
        build_line(8, ""),
        build_line(9, labels.top_url),
    )
    method_line = build_line(
        7, F.col("method"), F.col("requests"), sort_key=F.col("method")
    )
    url_line = build_line(10, F.col("requests"), F.col("url"))
    lines = (
        totals.select(F.explode(template_lines).alias("entry"))
        .union(counts.dropna(subset=["method"]).select(method_line))
        .union(_top_urls(counts.dropna(subset=["url"]), 1).select(url_line))
        .select("entry.*")
    )
    numbered = number_rows(lines, ["place", "key"], "line_no")
    return numbered.select(F.col("line_no").cast("int"), "line")


def with_fields_and_time(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields`` and ``utc_time``, which is null without a valid timestamp."""
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumn("utc_time", log_lines.extract_timestamp(F.col("fields")))
        .withColumn("utc_time", log_lines.parse_utc_timestamp(F.col("utc_time")))
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the traffic columns, which are null for malformed lines.

    Timestamps are converted to UTC.
    """
    fields = F.col("fields")
    size = get_field(F.col("fields"), log_lines.BYTES)
    protocol = get_field(fields, log_lines.PROTOCOL)
    status = get_field(fields, log_lines.STATUS)
    is_valid = (
        F.col("utc_time").isNotNull()
        & matches_fully(get_field(fields, log_lines.METHOD), '"[A-Za-z]+')
        & protocol.startswith("HTTP/")
        & protocol.endswith('"')
        & matches_fully(status, "[0-9]{3}")
        & matches_fully(size, "-|[0-9]{1,18}")
    )
    columns = {
        "ip": get_field(fields, log_lines.IP),
        "ts": F.col("utc_time"),
        "method": extract_request_method(fields),
        "url": get_field(fields, log_lines.URL),
        "response_code": status.try_cast("int"),
        "response_size": F.when(size != "-", size.try_cast("bigint")),
    }
    return (
        with_fields_and_time(lines)
        .withColumn("is_valid", is_valid)
        .withColumns(
            {name: F.when(F.col("is_valid"), value) for name, value in columns.items()}
        )
        .drop("fields", "utc_time")
    )


def mask_clients(lines: DataFrame, codebook: Codebook) -> DataFrame:
    """Add ``masked_line``, with the IP address and login masked and whitespace preserved."""

    def mask_token(token: Column, index: Column) -> Column:
        return F.when(
            index.isin(1, 5) & (token != "-"), codebook.mask(token)
        ).otherwise(token)

    # Prepend a space so that splitting on whitespace boundaries always yields whitespace,
    # field 1, whitespace, field 2, whitespace, field 3 and the rest of the line.
    padded = F.concat(F.lit(" "), "line")
    tokens = F.split(padded, r"(?<=[ \t])(?=[^ \t])|(?<=[^ \t])(?=[ \t])", 7)
    masked = F.array_join(F.transform(tokens, mask_token), "")
    return lines.withColumn("masked_line", F.substr(masked, F.lit(2)))


def _top_urls(counts: DataFrame, k: int) -> DataFrame:
    return top(counts, [F.desc("requests"), F.desc("url")], k)
