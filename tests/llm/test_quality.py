import random
import textwrap
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from linkloom.llm.crf import LinearChainCRF
from linkloom.llm.quality import (
    PRIOR,
    QualityRules,
    fit_line_model,
    evaluate_quality,
    filter_by_quality,
)
from linkloom.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_words, with_edge_case_rows
from tests.support import assert_rows_equal, create_df

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_sentences(seed, n_lines, separator=" "):
    rng = random.Random(seed)
    return "\n".join(
        separator.join(generate_words(rng, 15)).capitalize() + "."
        for _ in range(n_lines)
    )


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    normal = np.random.default_rng(seed).normal
    model = LinearChainCRF(normal(size=3), normal(size=(2, 2)))
    features = normal(size=(7, 3))
    label_sequences = np.array(list(product((0, 1), repeat=7)))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in label_sequences
    ]
    scores = label_sequences @ features @ model.weights + transition_scores
    decoded = model.decode(np.tile(features, (2, 1)), np.array([0, 7, 7, 14]))
    assert decoded.tolist() == 2 * label_sequences[scores.argmax()].tolist()
    marginals, n_transitions = model.expectations(features[:, None])
    assert marginals[:, 0] == pytest.approx(
        np.average(label_sequences, 0, np.exp(scores))
    )
    assert (n_transitions * model.transitions).sum() == pytest.approx(
        np.average(transition_scores, 0, np.exp(scores))
    )


@given(st.lists(st.text("ab  \n\n\r#é\xa0🙂", max_size=40), min_size=1, max_size=5))
def test_base_counts_match_brute_force(texts):
    results = QualityRules().judge(pa.array(texts))
    assert list(zip(*(results[name] for name in BASE_COLUMNS))) == [
        *map(brute_force.base_quality, texts)
    ]


def test_ambiguous_line_inherits_label_from_adjacent_lines():
    texts = [
        f"{generate_sentences(0, 1, separator)}\nmore\n{generate_sentences(1, 1, separator)}"
        for separator in (" ", " | ")
    ]
    assert QualityRules().judge(pa.array(texts))["line_is_content"].to_pylist() == [
        [True] * 3,
        [False] * 3,
    ]


def test_filters_by_content_ratio_and_rejects_edge_case_rows(spark):
    menu = generate_sentences(1, 3, " | ")
    rows = with_edge_case_rows(
        [
            generate_sentences(0, 5) + "\n" + menu,
            generate_sentences(2, 20_000),
            generate_sentences(0, 1) + "\n" + menu,
        ]
    )
    docs = documents(spark, rows)
    passing_rows = [rows[0], rows[0], rows[1]]
    expected = [
        (doc_id, *brute_force.base_quality(text), (doc_id, text) in passing_rows)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        evaluate_quality(docs).select("doc_id", *BASE_COLUMNS, "kept"), expected
    )
    assert_rows_equal(
        filter_by_quality(docs),
        [row for row in docs.collect() if row[:2] in passing_rows],
    )
    assert (
        evaluate_quality(docs.limit(0)).collect()
        == filter_by_quality(documents(spark, [])).collect()
        == []
    )


def test_fitted_model_is_accurate_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    assert not np.allclose(model.weights, PRIOR.weights)
    predictions_df = evaluate_quality(docs, QualityRules(model, 0, 100)).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    accuracy_df = predictions_df.groupBy("quality").agg(
        avg((col("kept") == (col("quality") == 1)).cast("int"))
    )
    assert [accuracy > 0.9 for _, accuracy in accuracy_df.collect()] == [True, True]
    assert (
        QualityRules(model)
        .judge(pa.array([textwrap.fill(generate_sentences(0, 20), 70)]))["kept"]
        .all()
    )


def test_labels_override_prior_under_weak_regularization(spark):
    texts = [
        generate_sentences(doc_id, 6, (" ", " | ")[doc_id % 2]) for doc_id in range(42)
    ]
    labels = create_df(
        spark,
        "doc_id bigint, quality int",
        *((doc_id, doc_id % 2) for doc_id in range(40)),
    )
    fitted = fit_line_model(documents(spark, enumerate(texts)), labels, pull=0.003)
    predictions = [
        QualityRules(model).judge(pa.array(texts[40:]))["kept"].tolist()
        for model in (PRIOR, fitted)
    ]
    assert predictions == [[True, False], [False, True]]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, None), (2, 0), (2, 1), (None, 0), (3, 0)]]
)
def test_falls_back_to_prior_without_examples_of_both_classes(spark, labels):
    docs = documents(
        spark,
        [*((doc_id, generate_sentences(doc_id, 50)) for doc_id in range(3)), (3, None)],
    )
    assert (
        fit_line_model(docs, create_df(spark, "doc_id bigint, quality int", *labels))
        is PRIOR
    )
