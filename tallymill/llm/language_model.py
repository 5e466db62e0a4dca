"""Text scoring with a context-mixing language model and a unigram baseline.

Training counts every byte n-gram in the corpus. Spark uses those counts to build a hash table of
bit counts, then trains one mixer per shard of n-grams and averages the mixers. During scoring, each
text adapts its own copy of the averaged mixer, so its score is independent of other scored texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import unigrams
from tallymill.llm.context_mixing import (
    CHECK_BITS,
    MAX_ORDER,
    Contexts,
    Mixer,
    Predictor,
    factorize_ngrams,
    ngrams,
    build_token_streams,
)
from tallymill.llm.tasks import (
    Batches,
    Columns,
    combine_counts,
    map_batches,
    slice_batches,
    text_column,
    with_text_metrics,
)
from tallymill.llm.texts import Texts
from tallymill.operators.ranking import top_per_group
from tallymill.runtime.workspace import Workspace

# Each distinct word and n-gram of a slice is looked up once, so larger slices need fewer lookups.
_SCORING_SLICE_BYTES = 2 << 20
_SLOTS_PER_KEY = 3


@dataclass(frozen=True)
class LanguageModelConfig:
    """Language model hyperparameters.

    The hash table grows with the number of contexts in the corpus, up to ``2 ** table_bits`` slots
    of 12 bytes, which bounds the broadcast size. On a collision, the more frequent context keeps
    the slot and the other is treated as unseen.
    """

    orders: Sequence[int] = (1, 2, 3, 4)
    table_bits: int = 23
    grams_per_mixer: int = 200_000
    training_steps: int = 1_000
    adaptation_rate: float = 3e-4
    frequent_words: int = unigrams.MAX_FREQUENT_WORDS

    def __post_init__(self) -> None:
        if not self.orders or not all(1 <= order <= MAX_ORDER for order in self.orders):
            raise ValueError(f"orders must be between 1 and {MAX_ORDER}")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by ``train``."""

    settings: LanguageModelConfig
    predictor: Broadcast
    mixer_state: np.ndarray
    baseline: unigrams.Unigrams


def train(
    docs: DataFrame,
    settings: LanguageModelConfig = LanguageModelConfig(),
    text: str = "text",
) -> LanguageModel:
    """Train a model on the full text of every row, including duplicates.

    Null texts are treated as empty. Empty input returns an untrained model.
    """
    texts = docs.select(text_column(text))
    with Workspace(docs.sparkSession, "language-model") as scratch:
        ngram_counts = scratch.store(
            "ngrams", _count_ngrams(texts, max(settings.orders))
        )
        pair_stats = (
            ngram_counts.groupBy(F.expr("gram & 65535"))
            .agg(F.sum("n"), F.count("*"))
            .collect()
        )
        byte_pairs, occurrences, distinct_counts = (
            np.array(pair_stats, np.int64).reshape(-1, 3).T
        )
        pair_counts = np.bincount(byte_pairs, occurrences, 256 * 256)
        contexts = Contexts.build(pair_counts, settings.orders)
        bit_counts = scratch.store("bits", _count_bits(ngram_counts, contexts))
        table = _build_count_table(bit_counts, settings.table_bits)
        predictor = docs.sparkSession.sparkContext.broadcast(Predictor(contexts, table))
        mixer_state = _train_mixers(
            ngram_counts, int(distinct_counts.sum()), predictor, settings
        )
    return LanguageModel(settings, predictor, mixer_state, unigrams.Unigrams.fit(texts))


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``score``, ``bits_per_byte`` and the baseline metrics for each row.

    ``score`` is the log10 probability of the text's lowercased words and its end token.
    ``bits_per_byte`` is the code length divided by the number of bytes, including separators.
    ``base_score`` is the log10 probability under the unigram model, which was trained on
    ``train_tokens`` tokens and has ``n_known`` of the text's ``n_tokens`` in its vocabulary.

    A null or empty text is scored as a single end token. Rows with null or duplicate ids are scored
    normally. Other columns are ignored regardless of name, and empty input returns no rows. A task
    needs about 50 times the size of its longest text in memory.
    """
    predictor = model.predictor
    state = model.mixer_state
    rate = model.settings.adaptation_rate
    frequent_words = model.baseline.frequent(model.settings.frequent_words)
    frequent_words = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def compute_scores(texts: Texts) -> Columns:
        streams = build_token_streams(texts)
        bits = predictor.value.code_lengths(streams, state, rate)
        model_scores = [-bits * math.log10(2), bits / np.diff(streams.offsets)]
        return [
            *model_scores,
            *unigrams.compute_partial_scores(texts, frequent_words.value),
        ]

    texts = docs.select("doc_id", text_column(text))
    schema = f"score double, bits_per_byte double, {unigrams.PARTIAL_SCORE_SCHEMA}"
    scored = with_text_metrics(
        texts, "text", compute_scores, schema, _SCORING_SLICE_BYTES
    )
    return model.baseline.finish(scored.drop("text"))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            codes, unique_ngrams = factorize_ngrams(
                ngrams(build_token_streams(Texts.of(batch["text"])), order)
            )
            yield [unique_ngrams, np.bincount(codes)]

    partial_counts = map_batches(
        texts, lambda batches: combine_counts(count(batches)), "gram long, n long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _count_bits(ngram_counts: DataFrame, contexts: Contexts) -> DataFrame:
    """Count the ``zeros`` and ``ones`` for each ``key``, which is a context and binary decision."""

    def count(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            decisions = contexts.decisions(batch["gram"].to_numpy())
            counts = np.repeat(batch["n"].to_numpy(), np.diff(decisions.offsets))
            yield from ([2 * keys + decisions.bits, counts] for keys in decisions.keys)

    partial_counts = map_batches(
        ngram_counts,
        lambda batches: combine_counts(count(batches)),
        "cell long, n long",
    )
    sums = F.expr("sum(n * (1 - cell % 2)) AS zeros"), F.expr(
        "sum(n * (cell % 2)) AS ones"
    )
    return partial_counts.groupBy(F.expr("cell DIV 2 AS key")).agg(*sums)


def _build_count_table(bit_counts: DataFrame, max_bits: int) -> np.ndarray:
    num_slots = 1 << min((_SLOTS_PER_KEY * bit_counts.count()).bit_length(), max_bits)
    with_slot = bit_counts.withColumn(
        "place", F.shiftright("key", CHECK_BITS) % num_slots
    )
    top_per_slot = top_per_group(
        with_slot, ["place"], [F.expr("zeros + ones").desc(), "key"], 1
    )
    entry_exprs = "float(zeros)", "float(ones)", f"float(key % {1 << CHECK_BITS})"
    slots, *columns = (
        top_per_slot.selectExpr("int(place)", *entry_exprs).toArrow().columns
    )
    table = np.zeros((num_slots, len(entry_exprs)), np.float32)
    table[slots.to_numpy()] = np.column_stack([column.to_numpy() for column in columns])
    return table


def _train_mixers(
    ngram_counts: DataFrame,
    num_ngrams: int,
    predictor: Broadcast,
    settings: LanguageModelConfig,
) -> np.ndarray:
    """Train one mixer per shard of n-grams, in deterministic hash order, and average the states."""
    if not num_ngrams:
        return Mixer.untrained_state(len(settings.orders))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        training_data = shard["gram"].to_numpy(), shard["n"].to_numpy()
        state = predictor.value.train_mixer(*training_data, settings.training_steps)
        return pa.table({"place": np.arange(len(state)), "value": state})

    num_shards = math.ceil(num_ngrams / settings.grams_per_mixer)
    means = (
        ngram_counts.withColumn("draw", F.xxhash64("gram"))
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "place long, value float")
        .groupBy("place")
        .avg("value")
    )
    return np.array([value for _, value in sorted(means.collect())], np.float32)
