"""A smoothed unigram language model that is exact for any vocabulary size.

Tokens are the lowercased words of a text plus one end-of-text token. Frequent tokens would skew a
join, so they are looked up in memory within each task. Only rare words are joined to the stored
counts, and those that turn out to be hot keys in the scored texts are salted.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import lengths_to_offsets, row_sums, ragged_to_list_array
from tallymill.llm.tasks import (
    Batches,
    Columns,
    combine_counts,
    map_batches,
    slice_batches,
)
from tallymill.llm.texts import Texts
from tallymill.operators import joins
from tallymill.runtime.workspace import stored

SMOOTHING = 0.5
MAX_FREQUENT_WORDS = 1 << 20
MAX_FREQUENT_BYTES = 32
PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_frequent long, log_counts double, rare array<binary>"
)

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
# Sample one in this many rows to detect hot keys. This affects only how the join is partitioned.
_ROWS_PER_CHECK = 32


@dataclass(frozen=True)
class Unigrams:
    """Materialized per-token ``counts``, with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, texts_df: DataFrame) -> "Unigrams":
        """Count the tokens in the ``text`` column. A null text contributes only the end token."""
        schema = "word binary, n long"
        partial_counts_df = map_batches(
            texts_df, lambda batches: combine_counts(_count_tokens(batches)), schema
        )
        counts_df = stored(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), "unigrams"
        )
        total_tokens, vocab_size = counts_df.agg(F.sum("n"), F.count("*")).first()
        return cls(counts_df, total_tokens or 0, vocab_size)

    def frequent(self, limit: int = MAX_FREQUENT_WORDS) -> dict[bytes, int]:
        """Collect counts for the end token and short words with frequency at least ``1 / limit``.

        At most ``limit`` words can meet this threshold, which bounds the size of the result.
        """
        is_frequent = (F.col("n") >= self.tokens / limit) & (
            F.length("word") <= MAX_FREQUENT_BYTES
        )
        words, counts = (
            self.counts.filter(is_frequent | (F.col("word") == F.lit(_END_TOKEN)))
            .toArrow()
            .columns
        )
        return dict(zip(words.to_pylist(), counts.to_pylist(), strict=True))

    def finish(self, partial_scores_df: DataFrame) -> DataFrame:
        """Derive ``n_known``, ``train_tokens`` and ``base_score`` from ``PARTIAL_SCORE_SCHEMA``."""
        indexed_df = stored(
            partial_scores_df.withColumn("row", F.monotonically_increasing_id()),
            "unigram-scores",
        )
        gain = F.log10(F.col("n") / SMOOTHING + 1)
        # A single long join key allows radix sort; an equality on the words would add a second key.
        tokens_df = indexed_df.select("row", F.explode("rare").alias("token"))
        tokens_df = tokens_df.withColumn("key", F.xxhash64("token"))
        sample_df = tokens_df.filter(F.col("row") % _ROWS_PER_CHECK == 0)
        gains_df = (
            joins.HotKeys.find(
                sample_df, "key", joins.ROWS_PER_TASK // _ROWS_PER_CHECK + 1
            )
            .join(tokens_df, self.counts.withColumn("key", F.xxhash64("word")))
            .filter("token BETWEEN word AND word")
            .groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(gain).alias("gain"))
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        log_counts = F.expr("log_counts + coalesce(gain, 0)")
        score_cols = {
            "n_known": F.expr("n_frequent + coalesce(n_rare, 0)"),
            "train_tokens": F.lit(self.tokens).cast("long"),
            "base_score": log_counts - F.col("n_tokens") * log_total,
        }
        scored_df = (
            indexed_df.drop("rare")
            .join(gains_df, "row", "left")
            .withColumns(score_cols)
        )
        return scored_df.drop("row", "n_frequent", "log_counts", "n_rare", "gain")


def compute_partial_scores(
    texts: Texts, frequent_counts: Mapping[bytes, int]
) -> Columns:
    """Compute ``PARTIAL_SCORE_SCHEMA``: sums that treat rare tokens as unseen, plus those tokens."""
    words = texts.lower_words
    end_token_count = frequent_counts.get(_END_TOKEN, 0)
    codes, distinct_words = words.factorized
    counts = np.fromiter(
        map(frequent_counts.get, distinct_words.to_numpy(False), repeat(0)), np.int64
    )
    is_rare = (counts == 0)[codes]
    n_rare = row_sums(is_rare, words.offsets)
    return [
        words.counts + 1,
        words.counts - n_rare + (end_token_count > 0),
        row_sums(np.log10(counts + SMOOTHING)[codes], words.offsets)
        + math.log10(end_token_count + SMOOTHING),
        ragged_to_list_array(
            distinct_words.take(codes[is_rare]), lengths_to_offsets(n_rare)
        ),
    ]


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        codes, distinct_words = Texts.of(batch["text"]).lower_words.factorized
        yield [distinct_words, np.bincount(codes)]
        yield [pa.array([_END_TOKEN], distinct_words.type), [batch.num_rows]]
