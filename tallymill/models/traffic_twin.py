"""Build a count-only profile of web traffic and generate synthetic requests from it.

The profile has one histogram per aspect: request time, response, requests per client and requests
per page. The generator permutes the row indexes once per aspect and assigns them to that
histogram's bins. Unlike independent sampling, this preserves every count, including clients with
a single request. Aspects are independent of each other.
"""

import hashlib
from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.functions.draws import RowRandom
from tallymill.operators.ranking import running_sums
from tallymill.operators.synthetic import require_row_count
from tallymill.runtime.concurrency import map_concurrently
from tallymill.runtime.session import task_count
from tallymill.schemas import (
    TRAFFIC,
    conform_to_schema,
    create_local_df,
    create_empty_df,
)

Profile = Mapping[str, DataFrame]

# Grouping columns of each aspect's histogram. A null ``each`` marks the bin for null values.
ASPECTS = {
    "hours": ["day", "hour"],
    "responses": ["method", "response_code", "size_digits", "size_sign"],
    "clients": ["each", "is_ipv4"],
    "pages": ["each", "has_query"],
}
TABLES = (*ASPECTS, "unused_names")

_SHUFFLE_ROUNDS = 16
_ADDRESSES_PER_OCTET = 1 << 24
# Lower size bound for each digit count, starting at 1, followed by the maximum BIGINT.
_SIZE_STEPS = [0, *(10**digits for digits in range(1, 19)), 2**63 - 1]


def fit_profile(traffic: DataFrame) -> Profile:
    """Build the profile ``TABLES`` from all requests, including duplicates.

    Each bin stores its count in ``rows`` and the range of row indexes it covers. The profile
    contains no real address, URL or request, but it does list address ranges and a URL prefix
    that are absent from the input.
    """

    def build_cumulative_histogram(aspect: str) -> DataFrame:
        sums = {"end": F.col("rows"), "last_value": F.col("values")}
        return running_sums(_histogram(traffic, aspect), ASPECTS[aspect], sums)

    histograms = map_concurrently(
        traffic.sparkSession, build_cumulative_histogram, ASPECTS
    )
    return dict(
        zip(TABLES, [*histograms, _find_unused_identifiers(traffic)], strict=True)
    )


def generate_requests(profile: Profile, rows: int, seed: int) -> DataFrame:
    """Generate ``rows`` synthetic requests that follow the profile's distributions.

    Counts match the profile exactly when ``rows`` equals its row count. The same seed produces
    the same rows on any cluster. The output contains no real address or URL.
    """
    require_row_count(rows)
    spark = profile["unused_names"].sparkSession
    metadata = profile["unused_names"].first()
    if not rows:
        return create_empty_df(spark, TRAFFIC)
    if not metadata.rows:
        raise ValueError("a profile of no requests cannot give any")

    def to_profile_index(aspect: str) -> Column:
        index = _permute_index(F.col("id"), rows, f"{seed}:{aspect}").cast(
            "decimal(19,0)"
        )
        return F.call_function("div", index * metadata.rows, F.lit(rows)).alias(aspect)

    # Filters are not pushed down through a generator, so each permutation is evaluated only once.
    indexes = F.inline(F.array(F.struct(*map(to_profile_index, ASPECTS))))
    requests = spark.range(rows, numPartitions=task_count(spark)).select("id", indexes)
    for aspect in ASPECTS:
        requests = _with_class(requests, aspect, profile, metadata.rows)

    rng = RowRandom(seed, F.col("id"))
    digits = F.col("responses.size_digits")
    microseconds = F.col("hours.hour") * 3_600_000_000 + rng.below(
        "moment", 3_600_000_000
    )
    bounds = nested_literal(_SIZE_STEPS, "array<bigint>")
    sign = F.col("responses.size_sign")
    min_size = F.greatest(bounds[digits - 1], -sign)
    query = F.when(F.col("pages.has_query"), "?q=1").otherwise("")
    url = F.format_string(f"/{metadata.tag}/page-%d%s", "pages.value", query)
    midnight = F.col("hours.day").cast("timestamp_ntz")
    columns = {
        "ip": F.when(
            F.isnotnull("clients.each"),
            _synthetic_address(metadata.tag, metadata.first_octets),
        ),
        "ts": F.timestamp_add("MICROSECOND", microseconds, midnight),
        "method": F.col("responses.method"),
        "url": F.when(F.isnotnull("pages.each"), url),
        "response_code": F.col("responses.response_code"),
        "response_size": sign
        * (min_size + rng.below("size", bounds[digits] - min_size)),
    }
    return conform_to_schema(requests.withColumns(columns), TRAFFIC)


def fidelity(real: DataFrame, twin: DataFrame) -> DataFrame:
    """Compare real and synthetic traffic per ``aspect`` by distinct counts and ``distance``.

    ``distance`` is the total variation distance: the fraction of rows, from 0 to 1, that would
    have to change bin. Clients and pages are binned by the rounded log2 of their share of
    requests, so the tables may differ in size.
    """
    tables = {
        "real": (real, max(real.count(), 1)),
        "twin": (twin, max(twin.count(), 1)),
    }

    def compare_histograms(aspect: str) -> DataFrame:
        histograms = []
        for name, (traffic, total) in tables.items():
            bins = _histogram(traffic, aspect).withColumnRenamed("values", name)
            if "each" in bins.columns:
                bins = bins.withColumn("each", F.round(F.log2(F.col("each") / total)))
            signed_share = F.col("rows") / (total if name == "real" else -total)
            histograms.append(bins.withColumn("gap", signed_share))
        combined = histograms[0].unionByName(histograms[1], allowMissingColumns=True)
        sums = (F.sum(column).alias(column) for column in (*tables, "gap"))
        per_bin = combined.groupBy(*ASPECTS[aspect]).agg(*sums)
        return per_bin.select(
            F.lit(aspect).alias("aspect"),
            *(F.zeroifnull(F.sum(name)).alias(f"{name}_values") for name in tables),
            F.zeroifnull(F.sum(F.abs("gap")) / 2).alias("distance"),
        )

    return reduce(DataFrame.union, map(compare_histograms, ASPECTS))


def _histogram(traffic: DataFrame, aspect: str) -> DataFrame:
    """Count the ``rows`` and distinct ``values`` in each bin of an aspect."""
    row_count = F.count("*").alias("rows")
    size = F.col("response_size")
    if aspect in ("hours", "responses"):
        bin_columns = {
            "day": F.col("ts").cast("date"),
            "hour": F.hour("ts"),
            "size_digits": F.length(F.replace(size.cast("string"), F.lit("-"))),
            "size_sign": F.when(size < 0, -1).when(size >= 0, 1),
        }
        counts = (
            traffic.withColumns(bin_columns).groupBy(*ASPECTS[aspect]).agg(row_count)
        )
        return counts.withColumn("values", F.lit(1))
    value = F.col("ip" if aspect == "clients" else "url")
    type_flag = ~value.contains(":") if aspect == "clients" else value.contains("?")
    frequency = F.when(value.isNotNull(), F.col("rows"))
    return (
        traffic.groupBy(value)
        .agg(row_count)
        .groupBy(frequency.alias("each"), type_flag.alias(ASPECTS[aspect][1]))
        .agg(F.sum("rows").alias("rows"), F.count(value).alias("values"))
    )


def _find_unused_identifiers(traffic: DataFrame) -> DataFrame:
    """Return one row with the total ``rows``, unused IPv4 ``first_octets`` and unused ``tag``."""
    octet = F.regexp_extract("ip", r"\A([0-9]{1,3})\.", 1).try_cast("int")
    for attempt in count():
        tag = hashlib.sha256(b"%d" % attempt).hexdigest()[:10]
        uses_tag = F.lower("ip").startswith(_ipv6_prefix(tag)) | F.col(
            "url"
        ).startswith(f"/{tag}/")
        aggregates = F.count("*"), F.collect_set(octet), F.count_if(uses_tag)
        rows, used_octets, collisions = traffic.agg(*aggregates).first()
        if not collisions:
            metadata = rows, sorted(set(range(1, 255)) - set(used_octets)), tag
            schema = "rows bigint, first_octets array<int>, tag string"
            return create_local_df(traffic.sparkSession, [metadata], schema)


def _permute_index(index: Column, rows: int, salt: str) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(rows)`` without a Spark shuffle.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs all
    indexes by a reflection, and a hash bit shared by both partners decides whether they swap.
    """

    def swap_or_not(value: Column, key: Column) -> Column:
        partner = F.pmod(F.pmod(key, F.lit(rows)) - value, F.lit(rows))
        return F.when(
            F.xxhash64(key, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    digests = (
        hashlib.sha256(f"{salt}:{n}".encode()).digest() for n in range(_SHUFFLE_ROUNDS)
    )
    round_keys = nested_literal(
        [int.from_bytes(digest[:7]) for digest in digests], "array<bigint>"
    )
    return F.aggregate(round_keys, index, swap_or_not)


def _with_class(
    requests: DataFrame, aspect: str, profile: Profile, total_rows: int
) -> DataFrame:
    """Replace the row index in ``aspect`` with its histogram bin and its ``value`` in that bin.

    The range join is bucketed into as many blocks as there are bins, so each row is compared
    with about two bins.
    """
    width = total_rows // profile[aspect].count()
    blocks = F.expr(
        f"explode(sequence((end - rows) DIV {width}, (end - 1) DIV {width}))"
    )
    bins = profile[aspect].select(blocks.alias("block"), F.struct("*").alias("class"))
    rows_per_value = "class.each" if "each" in ASPECTS[aspect] else "class.rows"
    value = F.expr(
        f"class.last_value - (class.end - 1 - {aspect}) DIV {rows_per_value}"
    )
    return (
        requests.join(bins, F.expr(f"{aspect} DIV {width} = block"))
        .filter(f"{aspect} BETWEEN class.end - class.rows AND class.end - 1")
        .withColumn(aspect, F.col("class").withField("value", value))
        .drop("block", "class")
    )


def _synthetic_address(tag: str, first_octets: list[int]) -> Column:
    """Build an IPv4 address for IPv4 clients while unused ranges last, else a unique local IPv6."""
    client_id = F.col("clients.value")
    octet = F.get(
        nested_literal(first_octets, "array<int>"),
        (client_id / _ADDRESSES_PER_OCTET).cast("int"),
    )
    ipv4 = F.concat_ws(
        ".", octet, *(F.shiftright(client_id, bits) % 256 for bits in (16, 8, 0))
    )
    hextets = (F.shiftright(client_id, bits) % 65_536 for bits in (48, 32, 16, 0))
    ipv6 = F.format_string(f"{_ipv6_prefix(tag)}1:%x:%x:%x:%x", *hextets)
    return F.when(F.col("clients.is_ipv4") & octet.isNotNull(), ipv4).otherwise(ipv6)


def _ipv6_prefix(tag: str) -> str:
    return f"fd{tag[:2]}:{tag[2:6]}:{tag[6:]}:"
