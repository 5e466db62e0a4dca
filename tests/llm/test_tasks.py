"""Tests for the helpers that run NumPy code over DataFrames."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import tasks
from tallymill.llm.texts import Texts
from tests.comparison import collect_rows
from tests.llm.samples import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZé \t\n\x0b\x1c\xa0")))
def test_word_splitting_matches_regex(texts):
    words = Texts.of(pa.array(["cut off", *texts], pa.string()).slice(1)).lower().words
    actual = [word.decode() for word in words.texts.to_arrow().to_pylist()]
    assert actual == [word for text in texts for word in split_words(text, lower=True)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_slice_batches_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 20, "d", "eeeee"]})
    slices = [
        part["text"].to_pylist()
        for part in tasks.slice_batches(iter([batch]), "text", 5)
    ]
    assert slices == [["aaa", None, "bb"], ["c" * 20], ["d"], ["eeeee"]]


def test_combine_counts_preserves_totals_when_buffer_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(tasks, "_PENDING_BYTES", 400)
    partial_counts = [
        [np.arange(start, start + 9) % 40, np.full(9, start)] for start in range(60)
    ]
    totals = [Counter(), Counter()]
    for total, source in zip(
        totals, (partial_counts, tasks.combine_counts(partial_counts)), strict=True
    ):
        for keys, counts in source:
            total.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    assert totals[0] == totals[1]


def test_with_text_metrics_preserves_other_columns_and_replaces_conflicting_ones(spark):
    df = spark.sql(
        "SELECT map('k', 1) `a.b`, 'two words' AS source, 5 AS c0, 'old' AS N"
    )
    result_df = tasks.with_text_metrics(
        df, "source", lambda texts: [texts.words.counts], "n long"
    )
    assert result_df.columns == ["a.b", "source", "c0", "n"]
    assert collect_rows(result_df) == [({"k": 1}, "two words", 5, 2)]
