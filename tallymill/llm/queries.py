"""Predefined corpus queries, each applying one operator to full tables in ``data_dir``."""

import warnings
from datetime import datetime, time
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    bpe,
    conversation_repair,
    embedding_dedup,
    language_model,
    lexical_index,
    lexical_search,
    packing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    warc_archives,
    warc_writer,
    weighted_fingerprints,
)
from tallymill.llm.boosted_trees import Forest
from tallymill.llm.warc_records import CorruptArchiveError
from tallymill.plans.settings import AS_OF_DATE
from tallymill.runtime import filesystem
from tallymill.runtime.workspace import Workspace
from tallymill.sources.tables import read_repartitioned, read_table

# Spark redacts config keys containing "secret" from its logs.
PSEUDONYM_KEY_SETTING = "spark.tallymill.pseudonyms.secret"
# Publicly known key for sample data only. It provides no security.
SAMPLE_PSEUDONYM_KEY = "a public key for sample data"

_MISSING_KEY_MESSAGE = (
    f"set {PSEUDONYM_KEY_SETTING}: without it, anyone can undo the pseudonyms"
)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, plus the replacement spans."""
    return pseudonyms.pseudonymise(
        _read_texts(spark, data_dir), get_pseudonym_key(spark)
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, distances from corpus-fitted references, and verdict."""
    docs = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return quality_rules.judge(docs, quality_rules.fit_references(docs)).drop(
        "text", "lang"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and each context limit's effect."""
    histogram = token_counts.length_histogram(
        _read_texts(spark, data_dir), bpe.Vocabulary.load()
    )
    return token_counts.with_suffix_sums(histogram)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95, connected component and keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in packed 2,048-token sequences and a token id checksum."""
    chunks = packing.chunk_documents(
        _read_texts(spark, data_dir), bpe.Vocabulary.load()
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained with 25% of labels held out."""
    scored = quality_classifier.classify(
        _read_texts(spark, data_dir), train_quality_forest(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained with a 20% holdout."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, of=5)
    scored = language_model.score(docs, language_model.train(docs.filter(~held_out)))
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, make them seekable, and read back each record's metadata."""
    seekable_dir = Workspace(spark, "seekable-warc").path("archives")
    with Workspace(spark, "monolithic-warc") as scratch:
        staging_dir = scratch.path("archives")
        captured_at = datetime.combine(AS_OF_DATE, time())
        warc_writer.write_pages(
            read_repartitioned(spark, data_dir, "pages"), staging_dir, captured_at
        )
        results = warc_archives.normalise_archives(
            spark, filesystem.escape_glob(staging_dir), seekable_dir
        )
        if failure := results.filter("error IS NOT NULL").first():
            raise CorruptArchiveError(f"{failure.source}: {failure.error}")
    records = warc_archives.read_records(warc_archives.read_index(spark, seekable_dir))
    is_response = "fields['warc-type'] = 'response'"
    declared_length = "bigint(http_fields['content-length'])"
    declared_digest = "substring_index(fields['warc-payload-digest'], ':', -1)"
    return records.selectExpr(
        "bigint(fields['page-id']) AS page_id",
        f"if({is_response}, length(payload), {declared_length}) AS payload_bytes",
        f"if({is_response}, sha2(payload, 256), {declared_digest}) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(strlen(payload) >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(_read_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(_read_texts(spark, data_dir), bpe.Vocabulary.load()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make roles alternate."""
    return conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    ).turns()


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint for estimating pairwise similarity."""
    return weighted_fingerprints.with_fingerprints(_read_texts(spark, data_dir)).drop(
        "text"
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lexical search results for each benchmark item."""
    index = lexical_index.build_index(_read_texts(spark, data_dir))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"))


_TERMS_SQL = rf"""unnest(regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""
BENCHMARK_HITS_SQL = f"""
WITH words AS (SELECT doc_id, {_TERMS_SQL} AS term FROM documents),
    totals AS (SELECT count(DISTINCT doc_id) AS docs, count(*) AS terms FROM words),
    postings AS (
        SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
               sum(count(*)) OVER (PARTITION BY doc_id) AS n
        FROM words GROUP BY doc_id, term),
    scores AS (
        SELECT item_id, doc_id, sum(
            floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * docs // terms))))::BIGINT AS score
        FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark)
        JOIN postings USING (term), totals GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

QUERIES = (
    pseudonymised_documents,
    divergence_verdicts,
    token_length_histogram,
    embedding_duplicates,
    packed_pieces,
    quality_scores,
    language_model_scores,
    archived_pages,
    simhash_components,
    bpe_round_trip,
    repaired_conversations,
    document_fingerprints,
    benchmark_hits,
)


def train_quality_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on 75% of the corpus's labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))
    return quality_classifier.train(_read_texts(spark, data_dir), labels)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonym key, or warn and fall back to the sample key."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        warnings.warn(_MISSING_KEY_MESSAGE, stacklevel=2)
    return (key or SAMPLE_PSEUDONYM_KEY).encode()


def require_pseudonym_key(spark: SparkSession) -> None:
    """Exit if no key is configured, to avoid publishing pseudonyms made with the sample key."""
    if not spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        raise SystemExit(_MISSING_KEY_MESSAGE)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return the predicate ``crc32(doc_id) % of == fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
