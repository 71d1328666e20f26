"""Tests for the GRU language model: gradients, probabilities, token counts and held-out gain over the unigram baseline."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from holdfast.llm import jobs, language_model
from holdfast.llm.gru import END, ModelShape, Weights, ForwardPass, iter_forward_passes
from holdfast.llm.language_model import fit_language_model, score_documents
from tests.comparison import assert_same_rows, rows
from tests.llm.texts import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, prose, split_words

TINY_MODEL_SHAPE = ModelShape(hidden=3, classes=3, members=2)
TOKEN_STATS_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def weights() -> Weights:
    return Weights(
        TINY_MODEL_SHAPE,
        np.random.default_rng(3).normal(0, 0.7, Weights(TINY_MODEL_SHAPE).flat.shape),
    )


def expected_token_stats(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, lower=True), None]
    )
    total = counts.total()
    tokenized = [[*split_words(text, lower=True), None] for text in texts]
    scores = [
        sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        for tokens in tokenized
    ]
    return [
        (len(tokens), sum(token in counts for token in tokens), total, score)
        for tokens, score in zip(tokenized, scores)
    ]


def test_backpropagation_matches_numerical_gradient(weights):
    symbols = np.array(
        [
            [1, 2, 5, END, 3, 4],
            [END, 4, 4, 1, TINY_MODEL_SHAPE.symbols, TINY_MODEL_SHAPE.symbols],
        ],
        np.uint16,
    ).T
    hidden_state = np.full((TINY_MODEL_SHAPE.hidden, 2), 0.3, np.float32)

    def compute_loss(flat_weights: np.ndarray) -> float:
        return (
            -ForwardPass(Weights(TINY_MODEL_SHAPE, flat_weights), symbols, hidden_state)
            .log10_chances()
            .sum()
            * math.log(10)
            / 8
        )

    steps = np.eye(len(weights.flat)) / 100
    numerical_gradient = [
        (compute_loss(weights.flat + step) - compute_loss(weights.flat - step)) / 0.02
        for step in steps
    ]
    assert ForwardPass(weights, symbols, hidden_state).gradient() == pytest.approx(
        numerical_gradient, abs=2e-4
    )


def test_next_symbol_probabilities_sum_to_one(weights):
    sequences = np.array(
        [[END, 3, 1, next_symbol] for next_symbol in range(TINY_MODEL_SHAPE.symbols)],
        np.uint16,
    )
    assert (
        10 ** next(iter_forward_passes(weights, sequences, 3)).log10_chances()[-1]
    ).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(weights):
    symbols = [*np.random.default_rng(4).integers(1, TINY_MODEL_SHAPE.symbols, 20), END]
    sequences = np.array([[END, *symbols, *symbols]], np.uint16)
    full_log_probs, windowed_log_probs = (
        np.concatenate(
            [w.log10_chances() for w in iter_forward_passes(weights, sequences, n)]
        ).ravel()
        for n in (99, 4)
    )
    assert windowed_log_probs == pytest.approx(full_log_probs) and full_log_probs[
        : len(symbols)
    ] == pytest.approx(full_log_probs[len(symbols) :])


def test_model_learns_long_range_dependencies(documents):
    def make_sentence(first_word: str, last_word: str) -> str:
        return f"{first_word} and so on and so on {last_word}"

    sentences = [make_sentence("if", "then"), make_sentence("either", "or")]
    train_rows = [(n, sentences[n * n % 7 % 2] + " " * (n % 50)) for n in range(30_000)]
    model = fit_language_model(documents(*train_rows).coalesce(1))
    scored_df = score_documents(
        documents(
            (1, make_sentence("if", "then")), (2, make_sentence("either", "then"))
        ),
        model,
    )
    matched_score, mismatched_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert -1 < matched_score < 0 and mismatched_score < matched_score - 1


@pytest.mark.parametrize("common_words", [300, 1 << 22])
def test_edge_case_token_stats_are_exact_regardless_of_common_word_limit(
    odd_docs, documents, monkeypatch, common_words
):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", common_words)
    train_texts = [None, "ONE é", *[prose(n, 80) for n in range(60)]]
    model = fit_language_model(documents(*enumerate(train_texts)))
    scored_df = score_documents(odd_docs.withColumn("score", odd_docs.text), model)
    result_df = scored_df.select(
        "doc_id",
        "text",
        *TOKEN_STATS_COLUMNS,
        expr("score < 0 and score > double('-inf')"),
        *COLLIDING_COLUMN_NAMES,
    )
    expected = zip(
        EDGE_CASE_ROWS,
        expected_token_stats(train_texts, [text for _, text in EDGE_CASE_ROWS]),
        strict=True,
    )
    assert_same_rows(
        result_df,
        [
            (*row, *stats, True, *["mine"] * len(COLLIDING_COLUMN_NAMES))
            for row, stats in expected
        ],
    )


def test_handles_empty_input(documents):
    model = fit_language_model(documents())
    assert rows(score_documents(documents(), model)) == []
    (scored_row,) = score_documents(documents((1, "new words")), model).collect()
    assert (scored_row.n_known, scored_row.base_score, scored_row.score) == (
        0,
        0,
        pytest.approx(-3 * math.log10(257)),
    )


def test_job_has_exact_token_stats_and_beats_unigram_baseline_on_held_out_documents(
    spark, medium, sql_rows
):
    input_rows = sql_rows(medium, "SELECT doc_id, text FROM documents")
    docs = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, text in input_rows
    ]
    expected = expected_token_stats(
        [text for _, text, is_held_out in docs if not is_held_out],
        [text for _, text, _ in docs],
    )
    scored_rows = jobs.language_model_scores(spark, medium).collect()
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        [(doc[0], doc[2], *stats) for doc, stats in zip(docs, expected)],
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )
