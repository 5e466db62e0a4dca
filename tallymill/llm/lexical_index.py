"""A document-sharded inverted index with integer BM25 impacts and upper bounds for term pairs.

Each task indexes the documents it reads, so no text is shuffled and posting lists stay short even
for a term that appears in every document. The lexicon holds each term's corpus-wide weight. For the
terms with the longest posting lists, each shard also stores the maximum joint score of every pair.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.arrays import factorize, lengths_to_offsets, ragged_to_list_array
from tallymill.llm.max_score import UNPAIRED, Postings, compute_pairwise_max_scores
from tallymill.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_key,
    map_batches,
    slice_batches,
    text_column,
)
from tallymill.llm.texts import Parts, Texts
from tallymill.operators.ranking import top_with_rank
from tallymill.runtime import filesystem
from tallymill.runtime.session import task_count
from tallymill.runtime.workspace import stored
from tallymill.sources.editions import Edition, get_latest_edition

POSTINGS_PER_SHARD = 1 << 21
MAX_PAIRED_TERMS = 512

_DOC, _IMPACT = np.dtype("<u2"), np.dtype("<i4")
_MAX_DOCS_PER_SHARD = 1 << 16
_POSTING_LIST_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Index:
    """The materialized tables of an inverted index.

    ``lexicon`` has each ``term`` with its ``weight`` and, for paired terms, its ``slot``.
    ``postings`` has the packed ``docs`` and ``impacts`` per ``shard`` and ``term``, with the
    maximum impact in ``top``. ``shards`` has the document ``ids`` that ``docs`` index into, and the
    pairwise maximum scores in ``joint``.
    """

    lexicon: DataFrame
    postings: DataFrame
    shards: DataFrame

    def save(self, output: str) -> None:
        """Save the index as a new edition, which becomes visible only once fully written."""
        with Edition(self.shards.sparkSession, output) as edition:
            edition.write_all(**vars(self))

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "Index":
        """Load the latest index saved at ``output``. Searching it reads no source documents."""
        edition_dir = get_latest_edition(spark, output)
        paths = (filesystem.join(edition_dir, field.name) for field in fields(cls))
        return cls(
            *(spark.read.parquet(filesystem.escape_glob(path)) for path in paths)
        )


class Shard(NamedTuple):
    """A shard with a subset of its posting lists, keyed by term."""

    number: int
    ids: pa.Array
    joint: np.ndarray
    lists: dict[bytes, Postings]


class _PostingsSlice(NamedTuple):
    """Postings as parallel arrays. ``docs`` indexes ``ids``; ``terms`` indexes ``vocabulary``."""

    ids: pa.Array
    vocabulary: pa.Array
    docs: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


def tokenize(texts: Texts) -> Parts:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowered = texts.lower()
    data = lowered.data
    is_letter = (data - np.uint8(ord("a"))) < 26
    is_digit = (data - np.uint8(ord("0"))) < 10
    return lowered.split_at(~(is_letter | is_digit) & (data < 0x80))


def build_index(
    docs: DataFrame,
    text: str = "text",
    shard_postings: int = POSTINGS_PER_SHARD,
    paired_terms: int = MAX_PAIRED_TERMS,
) -> Index:
    """Build an inverted index over the full text of each document, identified by ``doc_id``.

    Given N documents with L terms in total, a term with document frequency df has the weight
    ``1000 ln((2N + 2) / (2df + 1))``, rounded down. If it occurs tf times in a document of n terms,
    its impact is ``10^9 tf div (1000 tf + 8m)`` with ``m = 10 + 90nN div L``. This is BM25 with
    k1 = 0.8 and b = 0.9, in integer arithmetic so that scores do not depend on summation order.

    Null texts and texts without terms are neither counted nor searchable. Every other row is a
    document, even if its id is null or duplicated. Other columns are ignored, and empty input
    returns an empty index. A task needs about 30 times the size of its longest text in memory.
    ``shard_postings`` and ``paired_terms`` do not affect search results.
    """
    texts = docs.select("doc_id", text_column(text))
    ids_ddl = f"ids array<{texts.dtypes[0][1]}>"
    counts = map_batches(texts.select("text"), _count_terms, "docs long, terms long")
    n_docs, n_terms = (total or 0 for total in counts.groupBy().sum().first())

    build_postings = partial(
        _build_posting_lists,
        n_docs=n_docs,
        n_terms=n_terms,
        shard_postings=shard_postings,
    )
    schema = f"shard long, term binary, df int, top int, docs binary, impacts binary, {ids_ddl}"
    index_rows = stored(map_batches(texts, build_postings, schema), "postings")
    postings = index_rows.filter("df IS NOT NULL").drop("ids")

    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    doc_freqs = postings.groupBy("term").agg(F.sum("df").alias("df"))
    lexicon = stored(
        doc_freqs.withColumn("weight", weight).filter("weight > 0"), "lexicon"
    )
    paired = top_with_rank(lexicon, [F.desc("df"), "term"], paired_terms)
    paired = F.broadcast(
        stored(paired.selectExpr("term", "weight", "slot - 1 AS slot"), "paired")
    )

    def compute_pair_bounds(batches: Batches) -> Iterator[Columns]:
        for shard_id, doc_ids, _, posting_lists in read_shards(batches):
            pair_max_scores = compute_pairwise_max_scores(
                list(posting_lists.values()), paired_terms, len(doc_ids)
            )
            yield [
                [shard_id],
                ragged_to_list_array(doc_ids, [0, len(doc_ids)]),
                [pair_max_scores.tobytes()],
            ]

    shard_headers = index_rows.filter("df IS NULL").select(
        "shard", "ids", F.lit(b"").alias("joint")
    )
    shards = partition_by_shard(shard_headers, postings.join(paired, "term"))
    shards = stored(
        map_batches(
            shards, compute_pair_bounds, f"shard long, {ids_ddl}, joint binary"
        ),
        "shards",
    )
    lexicon_with_slots = lexicon.join(paired.drop("weight"), "term", "left").fillna(
        {"slot": UNPAIRED}
    )
    return Index(lexicon_with_slots.drop("df"), postings, shards)


def partition_by_shard(shards: DataFrame, postings: DataFrame) -> DataFrame:
    """Union and partition by shard, sorting each shard's header row before its posting lists.

    ``postings`` must have ``weight`` and ``slot`` columns.
    """
    combined = shards.unionByName(postings.drop("df"), allowMissingColumns=True)
    partitioned = combined.repartition(task_count(shards.sparkSession), "shard")
    return partitioned.sortWithinPartitions("shard", F.isnotnull("term"))


def read_shards(batches: Batches) -> Iterator[Shard]:
    """Yield one shard at a time from the output of ``partition_by_shard``."""
    for rows in rebatch_by_key(batches, "shard"):
        column_names = "term", "top", "weight", "slot", "docs", "impacts"
        posting_lists = {
            term: Postings(
                max_impact * weight,
                weight,
                slot,
                np.frombuffer(docs, _DOC),
                np.frombuffer(impacts, _IMPACT),
            )
            for term, max_impact, weight, slot, docs, impacts in zip(
                *(rows[name][1:].to_pylist() for name in column_names), strict=True
            )
        }
        pair_max_scores = np.frombuffer(rows["joint"][0].as_py(), np.int64)
        yield Shard(
            rows["shard"][0].as_py(),
            rows["ids"][0].values,
            pair_max_scores,
            posting_lists,
        )


def _count_terms(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        counts = tokenize(Texts.of(batch["text"])).counts
        yield [[np.count_nonzero(counts)], [counts.sum()]]


def _build_posting_lists(
    batches: Batches, n_docs: int, n_terms: int, shard_postings: int
) -> Iterator[Columns]:
    shard_id = TaskContext.get().partitionId() << 32
    pending = []
    doc_count = 0
    posting_count = 0
    for batch in slice_batches(batches, "text"):
        if (
            doc_count + batch.num_rows > _MAX_DOCS_PER_SHARD
            or posting_count >= shard_postings
        ):
            yield from _emit_shard_rows(shard_id, pending)
            shard_id = shard_id + 1
            pending = []
            doc_count = 0
            posting_count = 0
        tokens = tokenize(Texts.of(batch["text"]))
        codes, vocabulary = tokens.factorized
        doc_term_keys, tf = np.unique(tokens.owners << 32 | codes, return_counts=True)
        docs = (doc_term_keys >> 32).astype(np.int32)
        terms = doc_term_keys.astype(np.int32)
        length_norm = np.array(
            [10 + 90 * n * n_docs // max(n_terms, 1) for n in tokens.counts.tolist()]
        )
        impacts = (10**9 * tf // (1000 * tf + 8 * length_norm[docs])).astype(_IMPACT)
        # Copy the ids so that they do not keep the whole batch of texts in memory.
        pending.append(
            _PostingsSlice(
                pa.concat_arrays([batch["doc_id"]]), vocabulary, docs, terms, impacts
            )
        )
        doc_count = doc_count + batch.num_rows
        posting_count = posting_count + len(doc_term_keys)
    yield from _emit_shard_rows(shard_id, pending)


def _emit_shard_rows(
    shard_id: int, parts: Sequence[_PostingsSlice]
) -> Iterator[Columns]:
    """Yield a header row with the shard's ids (ascending, nulls last), then one row per term."""
    if not any(len(part.docs) for part in parts):
        return
    ids = pa.concat_arrays([part.ids for part in parts])
    id_order = pc.sort_indices(ids).to_numpy()
    yield [
        [shard_id],
        *[[None]] * 5,
        ragged_to_list_array(ids.take(id_order), [0, len(ids)]),
    ]

    codes, vocabulary = factorize(pa.concat_arrays([part.vocabulary for part in parts]))
    doc_indices, keys = np.argsort(id_order), []
    for part in parts:
        keys.append(
            codes[part.terms] * np.int64(_MAX_DOCS_PER_SHARD) + doc_indices[part.docs]
        )
        codes = codes[len(part.vocabulary) :]
        doc_indices = doc_indices[len(part.ids) :]
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    doc_freqs = np.bincount(keys // _MAX_DOCS_PER_SHARD)
    docs = keys.astype(_DOC)[order]
    impacts = np.concatenate([p.impacts for p in parts])[order]
    offsets = lengths_to_offsets(doc_freqs)
    packed = [
        Texts(a.view(np.uint8), a.itemsize * offsets).to_arrow()
        for a in (docs, impacts)
    ]
    max_impacts = np.maximum.reduceat(impacts, offsets[:-1])
    columns = (
        np.full(len(doc_freqs), shard_id),
        vocabulary,
        doc_freqs,
        max_impacts,
        *packed,
        pa.nulls(len(doc_freqs)),
    )
    for start in range(0, len(doc_freqs), _POSTING_LIST_BATCH_SIZE):
        yield [column[start : start + _POSTING_LIST_BATCH_SIZE] for column in columns]
