"""Tests for the corpus pipeline and for all queries on empty tables. All data is synthetic."""

import struct

import numpy as np
import pytest

import corpus_pipeline
from tallymill.llm import queries
from tallymill.llm.__main__ import main
from tallymill.sources.editions import read_latest_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_low_quality_text,
    make_edge_case_docs,
    make_prose,
    split_words,
)
from tests.llm.test_quality import plain_features

CLASHING_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, kept string, score string, document string, spans string"
LABELS_SCHEMA = "doc_id bigint, quality int"
EMAIL_ADDRESS = "ann.lee@mail.example.com"

CLEAN_DOCS = [(n, make_prose(n, 200 + n)) for n in range(40)] + [
    (40, f"{make_prose(40)} {EMAIL_ADDRESS}")
]
DUPLICATE_DOCS = [
    (50, make_prose(0, 200)),
    (51, make_prose(1, 201).replace(" the ", " The ", 1)),
    CLEAN_DOCS[2],
]
LOW_QUALITY_DOCS = [(100 + n, make_low_quality_text(n, 60 + n)) for n in range(32)]


def with_clashing_columns(docs):
    return [(*row, "en", *"abcd") for row in docs]


@pytest.fixture
def corpus(data_dir):
    docs = with_clashing_columns(
        [
            *CLEAN_DOCS,
            *DUPLICATE_DOCS,
            *LOW_QUALITY_DOCS,
            (200, None),
            (201, "too short"),
        ]
    )
    labels = [(n, 1) for n, _ in CLEAN_DOCS] + [(n, 0) for n, _ in LOW_QUALITY_DOCS]
    return data_dir(
        documents=(docs, CLASHING_DOCS_SCHEMA), labels=(labels, LABELS_SCHEMA)
    )


def test_each_stage_takes_effect_and_preserves_schema(spark, corpus):
    docs_df, ids_by_stage = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus).checkpoint()
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    high_quality_ids = sorted(doc_id for doc_id, _ in CLEAN_DOCS + DUPLICATE_DOCS)
    assert (
        set(high_quality_ids)
        < set(ids_by_stage[0])
        < set(high_quality_ids).union(dict(LOW_QUALITY_DOCS))
    )
    assert ids_by_stage[1:] == [high_quality_ids, list(range(41)), list(range(41))]
    assert_rows(docs_df.filter("doc_id < 40"), with_clashing_columns(CLEAN_DOCS[:40]))
    text = docs_df.filter("doc_id = 40").first().text
    assert EMAIL_ADDRESS not in text and len(text) == len(CLEAN_DOCS[40][1])


@pytest.mark.usefixtures("as_if_large")
def test_packed_token_ids_decode_to_clean_documents(spark, corpus, tokenizer, losses):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    token_ids_by_doc = {
        row.doc_id: struct.unpack(f"<{row.length}I", row.ids) for row in pieces
    }
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert len(pieces) == len(CLEAN_DOCS) and EMAIL_ADDRESS not in texts.pop(40)
    assert texts == dict(CLEAN_DOCS[:40])
    assert losses


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, table, corpus, ids_of, name):
    docs = make_edge_case_docs()
    rows = [(*row, *[None] * 5) for row in docs]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, table(rows, CLASHING_DOCS_SCHEMA), corpus
    )
    if name == "quality_rules":
        rows = [row for row in rows if len(split_words(row[1])) >= 20]
    elif name == "quality_classifier":
        features = np.array([plain_features(text) for _, text in docs])
        scores = queries.train_quality_forest(spark, corpus).probabilities(features)
        rows = [row for row, score in zip(rows, scores, strict=True) if score >= 0.7]
        assert {None, 3, 11} <= {row[0] for row in rows}
    elif name == "simhash_near_dedup":
        # Texts with no words form one cluster, runs of "a" form another, and one row is an exact duplicate.
        rows = [row for row in set(rows) if row[0] not in (1, 2, 8)]
    elif name == "best_fit_packing":
        result_df, rows = result_df.select("doc_id", "ids"), []
        for doc_id, token_ids in (
            (doc_id, [*ids_of(text), 0]) for doc_id, text in docs
        ):
            pieces = (
                token_ids[max(end - 2_048, 0) : end]
                for end in range(len(token_ids), 0, -2_048)
            )
            rows += [
                (doc_id, struct.pack(f"<{len(piece)}I", *piece)) for piece in pieces
            ]
    assert_rows(result_df, rows)


def test_classifier_keeps_all_documents_without_labels(spark, data_dir):
    input_dir = data_dir(
        documents=(with_clashing_columns(CLEAN_DOCS), CLASHING_DOCS_SCHEMA),
        labels=([], LABELS_SCHEMA),
    )
    with pytest.warns(UserWarning, match="all are kept"):
        pieces_df = corpus_pipeline.run(spark, input_dir)
    assert_rows(pieces_df.select("doc_id"), [(doc_id,) for doc_id, _ in CLEAN_DOCS])


def test_updates_character_count_when_pseudonym_changes_length(spark, table):
    texts = [f"Born on {day} September 1999." for day in range(1, 9)]
    docs_df = table(
        [(text, len(text)) for text in texts], "text string, n_chars bigint"
    )
    replaced = collect_rows(corpus_pipeline.replace_personal_data(spark, docs_df, ""))
    assert (
        all(len(text) == n for text, n in replaced)
        and len(dict(map(reversed, replaced))) > 1
    )


def test_both_clis_require_pseudonym_key(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(SystemExit, match=queries.PSEUDONYM_KEY_SETTING):
        main(
            [
                "pseudonymised_documents",
                "--data-dir",
                str(tmp_path),
                "--output",
                output_dir,
            ]
        )
    with pytest.raises(SystemExit, match=queries.PSEUDONYM_KEY_SETTING):
        corpus_pipeline.main(str(tmp_path), output_dir)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_returns_no_rows_for_empty_tables(spark, data_dir, query):
    input_dir = data_dir(
        documents=([], CLASHING_DOCS_SCHEMA),
        labels=([], LABELS_SCHEMA),
        embeddings=([], "vec_id bigint, embedding array<float>"),
        pages=([], "page_id bigint, url string, html string"),
        conversations=([], "conv_id bigint, turn bigint, role string, text string"),
        benchmark=([], "item_id bigint, text string"),
    )
    assert query(spark, input_dir).collect() == []


def test_cli_writes_query_result(spark, corpus, tmp_path):
    main(
        [
            "token_length_histogram",
            "--data-dir",
            corpus,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    result_df = read_latest_table(
        spark, str(tmp_path / "out"), "token_length_histogram"
    )
    assert (
        result_df.first().total_docs
        == len(CLEAN_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS) + 2
    )
