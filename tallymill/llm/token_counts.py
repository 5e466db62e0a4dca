"""Exact token statistics computed from a histogram of encoded document lengths.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths. Once documents are counted by
length, totals, quantiles and truncation at any context limit can all be derived from suffix sums
over that histogram, without rescanning the texts.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.llm.bpe import ENCODING_SLICE_BYTES, Vocabulary
from tallymill.llm.tasks import Columns, text_column, with_text_metrics
from tallymill.llm.texts import Texts
from tallymill.operators.ranking import running_sums


def length_histogram(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Count the rows (``n_docs``) for each ``length`` in tokens. A null text has length 0.

    Duplicate rows are each counted. Other columns are ignored regardless of name, and empty input
    gives empty output. See ``bpe.encode`` for per-task memory requirements.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_tokens(texts: Texts) -> Columns:
        return [np.diff(broadcast_vocab.value.encode(texts)[1])]

    texts_df = docs.select(text_column(text))
    lengths_df = with_text_metrics(
        texts_df, "text", count_tokens, "length long", ENCODING_SLICE_BYTES
    )
    return lengths_df.groupBy("length").agg(F.count("*").alias("n_docs"))


def with_suffix_sums(histogram_df: DataFrame) -> DataFrame:
    """Add truncation statistics for a context limit equal to each observed length.

    ``longer_docs`` is the number of documents that would be truncated, ``truncated_tokens`` is how
    many of ``total_tokens`` would remain, and ``quantile`` is the fraction of ``total_docs`` that
    fits without truncation. An empty histogram gives empty output.
    """
    sum_exprs = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * F.col("length")}
    suffix_sums_df = running_sums(
        histogram_df.select("length", "n_docs"), [F.desc("length")], sum_exprs
    )
    return suffix_sums_df.selectExpr(
        "length",
        "n_docs",
        "docs - n_docs AS longer_docs",
        "tokens_total - tokens + length * docs AS truncated_tokens",
        "(docs_total - docs + n_docs) / docs_total AS quantile",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def length_quantiles(
    suffix_sums_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, per ``share``, the smallest ``length`` covering at least that fraction of documents."""
    ratios = [Fraction(p).limit_denominator(10**6) for p in probabilities]
    ratio_structs = [
        {"part": ratio.numerator, "whole": ratio.denominator} for ratio in ratios
    ]
    return (
        suffix_sums_df.select(
            "*",
            F.inline(
                nested_literal(ratio_structs, "array<struct<part: long, whole: long>>")
            ),
        )
        .filter("(total_docs - longer_docs) * whole >= total_docs * part")
        .groupBy(F.expr("part / whole").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def truncation_at_limits(suffix_sums_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``longer_docs`` and ``truncated_tokens`` for each ``context_limit``.

    A limit need not be an observed length. The truncated total is concave in the limit, so it is
    the lower envelope of the lines extended from each observed length with its left and right slopes.
    """
    limit = F.col("context_limit")
    length = F.col("length")
    slope = F.col("longer_docs") + F.when(limit < length, F.col("n_docs")).otherwise(0)
    return (
        suffix_sums_df.withColumn(
            "context_limit",
            F.explode(nested_literal(sorted(set(limits)), "array<long>")),
        )
        .groupBy("context_limit")
        .agg(
            F.max(F.when(limit < length, slope).otherwise(0)).alias("longer_docs"),
            F.min(F.col("truncated_tokens") + (limit - length) * slope).alias(
                "truncated_tokens"
            ),
        )
    )
