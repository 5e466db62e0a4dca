"""Score document quality with gradient-boosted trees trained on full-text statistics."""

import warnings

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import column_named
from tallymill.llm import text_statistics as statistics
from tallymill.llm.arrays import from_lists, row_sums, matrix_to_list_array
from tallymill.llm.boosted_trees import BoostingParams, Forest, fit_forest
from tallymill.llm.tasks import Columns, text_column, with_text_metrics
from tallymill.llm.texts import NEWLINE, Texts

MAX_TRAINING_ROWS = 100_000
THRESHOLD = 0.7

FEATURES = (
    "words",
    "characters_per_word",
    "lines_per_word",
    "distinct_words",
    "one_byte_words",
    "stuttered_words",
    "words_in_repeated_windows",
    "duplicate_lines",
    "chance_of_equal_words",
    *statistics.CHARACTER_CLASSES,
)


def features(texts: Texts) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All but the first are ratios, 0 for empty text."""
    words = texts.words
    class_counts = statistics.count_character_classes(texts)
    codes = statistics.factorize_per_text(words)
    newline_counts = texts.byte_counts[:, NEWLINE]
    per_word_numerators = [
        statistics.word_characters(texts),
        newline_counts,
        row_sums(statistics.first_occurrence_mask(codes), words.offsets),
        row_sums(np.diff(words.texts.offsets) == 1, words.offsets),
        row_sums(np.diff(codes, prepend=-1) == 0, words.offsets),
        statistics.count_repeated_words(words),
    ]
    equal_pairs = row_sums(np.bincount(codes)[codes] - 1, words.offsets)
    return np.column_stack(
        [
            words.counts,
            *(counts / np.maximum(words.counts, 1) for counts in per_word_numerators),
            statistics.duplicate_lines(texts) / (newline_counts + 1),
            equal_pairs / np.maximum(words.counts * (words.counts - 1), 1),
            class_counts / np.maximum(class_counts.sum(1, keepdims=True), 1),
        ]
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on at most ``max_rows`` labelled documents, sampled by smallest id hash.

    The limit bounds both the broadcast labels and the collected feature rows; no text is shuffled.
    Null ids and labels other than 0 and 1 are ignored, and multiple labels for one id are averaged.
    With no training data, the model scores every text 0.5.
    """
    raw_labels = labels.select(
        "doc_id", column_named(label_col).cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .avg("label")
    )
    # Prefilter on the hash so that tasks do not each send ``max_rows`` rows to the global limit.
    id_hash = F.xxhash64("doc_id")
    fraction = 2 * max_rows / max(mean_labels.count(), 1)
    candidates = mean_labels.toDF("doc_id", "label").filter(
        id_hash / 2.0**64 + 0.5 <= fraction
    )
    sampled_labels = candidates.orderBy(id_hash, "doc_id").limit(max_rows)
    texts = docs.select("doc_id", text_column(text_col))

    def extract_features(batch: Texts) -> Columns:
        return [matrix_to_list_array(features(batch))]

    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = (
        with_text_metrics(labelled, "text", extract_features, "features array<double>")
        .select(id_hash.alias("draw"), "features", "label")
        .orderBy("draw", "features")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = from_lists(sample["features"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    return fit_forest(feature_matrix, sample["label"].to_numpy(), boosting)


def classify(
    docs: DataFrame,
    forest: Forest,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= threshold, else 0).

    The score depends only on the full text, and null text is scored as empty. Duplicate rows are
    preserved and get the same score, and empty input gives empty output. Existing columns with the
    output names are overwritten. A task needs about 25 times its longest text in memory.
    """

    def score_batch(texts: Texts) -> Columns:
        score = forest.probabilities(features(texts))
        return [score, (score >= threshold).astype(np.int32)]

    return with_text_metrics(docs, text_col, score_batch, "score double, predicted int")


def filter_accepted(
    docs: DataFrame,
    forest: Forest,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``classify`` predicts as 1, with the input schema unchanged.

    If all training scores fall on one side of the threshold, as happens with no labels, too few
    labels or a single class, the model has no basis for rejecting texts. In that case, warn and
    return all rows.
    """
    min_score, max_score = forest.fitted_range
    if not min_score < threshold <= max_score:
        warnings.warn(
            "the labels do not tell good texts from bad, so all are kept", stacklevel=2
        )
        return docs
    rows = docs.select(F.struct("*").alias("row"), text_column(text_col))
    return classify(rows, forest, threshold).filter("predicted = 1").select("row.*")
