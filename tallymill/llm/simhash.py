"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar fingerprints."""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.graph.components import find_component_roots
from tallymill.llm.arrays import concat_ranges, row_histograms
from tallymill.llm.hamming_search import find_connecting_edges
from tallymill.llm.tasks import text_column, with_text_metrics
from tallymill.llm.texts import Texts
from tallymill.operators.joins import HotKeys, likely_matches
from tallymill.runtime.workspace import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_AT_ONCE = 1 << 18
_BITS_OF_BYTES = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprints(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Shingles are lowercased word n-grams joined by spaces, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = texts.lower().words
    spaced_words = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = spaced_words.offsets[first_words]
    ends = spaced_words.offsets[first_words + widths[text_ids]] - 1

    data = spaced_words.data.tobytes()
    hashes = np.empty(len(first_words), "<u8")
    for offset in range(0, len(first_words), _SHINGLES_AT_ONCE):
        chunk = slice(offset, offset + _SHINGLES_AT_ONCE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
        shingles = [data[start:end] for start, end in spans]
        hashes[chunk] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )

    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    bit_counts = [
        row_histograms(text_ids, byte, (len(texts), 256)) @ _BITS_OF_BYTES
        for byte in hash_bytes
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest ``doc_id``. Null and empty texts have fingerprint 0 and
    are matched like any other. Duplicate rows are preserved, sharing an id does not connect rows,
    and a component with only null ids has a null ``component_id``. Other columns are ignored
    regardless of name, and empty input gives empty output. Each task needs memory of about 25 times
    the size of its longest text.
    """
    fingerprints_df, distinct_df = _build_fingerprint_tables(docs, shingle_words, text)
    components_df = _with_components(distinct_df, max_distance)
    representatives_df = stored(
        _select_representatives(components_df).filter("size > 1"), "simhash-groups"
    )
    labeled_df = HotKeys.from_counts(representatives_df, "group", "size").join(
        components_df, representatives_df, "left"
    )
    labeled_df = labeled_df.selectExpr(
        "fingerprint", "coalesce(leader, first).doc_id AS component_id"
    )
    return (
        HotKeys.from_counts(distinct_df, "fingerprint", "copies")
        .join(fingerprints_df, labeled_df)
        .select("identity.doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component from ``find_near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the
    text. Rows that a Bloom filter rules out as duplicates skip the shuffle.
    """
    fingerprints_df, distinct_df = _build_fingerprint_tables(docs, shingle_words, text)
    representatives_df = _select_representatives(
        _with_components(distinct_df, max_distance)
    ).select(F.col("leader").cast("string"))
    # A string key needs no cast in the join, so the join can reuse the window's shuffle.
    keyed_df = docs.select(
        F.struct("*").alias("row"), _row_key(text).cast("string").alias("leader")
    )
    duplicate_keys_df = fingerprints_df.select(
        F.col("identity").cast("string").alias("leader")
    ).exceptAll(representatives_df)
    duplicate_keys_df = stored(duplicate_keys_df.distinct(), "surplus-rows")
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows stay cheap.
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy("leader"))
    candidates_df = (
        likely_matches(keyed_df, duplicate_keys_df)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    retained_df = candidates_df.join(representatives_df, "leader", "semi").select(
        "row.*"
    )
    return (
        likely_matches(keyed_df, duplicate_keys_df, "anti")
        .select("row.*")
        .union(retained_df)
    )


def _row_key(text: str) -> Column:
    """Build a key that distinguishes rows with duplicate ids and sorts the preferred row first."""
    text_hash = F.xxhash64(text_column(text)).alias("text_hash")
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", text_hash)


def _build_fingerprint_tables(
    docs: DataFrame, shingle_words: int, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first`` row key and ``copies`` count."""
    texts_df = docs.select(_row_key(text).alias("identity"), text_column(text))
    hashed_df = with_text_metrics(
        texts_df,
        "text",
        lambda batch: [fingerprints(batch, shingle_words)],
        "fingerprint long",
    )
    fingerprints_df = stored(hashed_df.drop("text"), "fingerprints")
    agg_exprs = F.min("identity").alias("first"), F.count("*").alias("copies")
    return fingerprints_df, stored(
        fingerprints_df.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
    )


def _with_components(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    roots_df = find_component_roots(
        find_connecting_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    joined_df = distinct_df.join(roots_df, "fingerprint", "left")
    return joined_df.select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group")
    )


def _select_representatives(components_df: DataFrame) -> DataFrame:
    return components_df.groupBy("group").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
