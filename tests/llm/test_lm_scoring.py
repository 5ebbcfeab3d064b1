import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from quotemill.llm import gru, queries
from quotemill.llm.lm_scoring import ModelSettings, score_documents
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_text_rows,
    split_words,
)


@pytest.fixture
def network():
    model = gru.Gru.from_counts(np.arange(12, 0, -1), classes=3, hidden=4)
    return replace(
        model, weights=np.random.default_rng(0).normal(0, 0.7, len(model.weights))
    )


def reference_log_likelihood(model, tokens):
    """Compute the log-likelihood one token at a time using the standard GRU equations."""
    params, state, total = model.named(model.weights), np.zeros(model.hidden), 0.0
    for prev_token, token in zip([0, *tokens], tokens):
        input_proj = (
            params["embedding"][prev_token] @ params["input"]
            + params["gate_bias"][:, 0]
        )
        recurrent_proj = state @ params["recurrent"]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - recurrent_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * recurrent_proj[2]
        )
        class_id = np.searchsorted(model.bounds, token, side="right") - 1
        class_scores, token_scores = (
            np.exp(params[name] @ state + params[f"{name}_bias"][:, 0])
            for name in ("class", "token")
        )
        in_class_scores = token_scores[
            model.bounds[class_id] : model.bounds[class_id + 1]
        ]
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * token_scores[token]
            / in_class_scores.sum()
        )
    return total


def assert_base_metrics(actual, rows, is_training):
    tokenized_docs = [
        [word.encode().lower() for word in split_words(text)] + [None]
        for _, text in rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_training(doc_id)
        for token in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                not is_training(doc_id),
                len(tokens),
                num_in_vocab,
                total,
                base_score,
            )
        )
    actual, expected = (
        sorted(side, key=lambda row: repr(row[:5])) for side in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_hidden_state_carries_across_windows_within_each_document(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 3)
    docs = [
        [*np.random.default_rng(size).integers(1, 12, size), 0]
        for size in (0, 40, 7, 7, 1)
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs]
    )
    assert np.exp(
        network.log_likelihoods(np.arange(12), np.arange(13))
    ).sum() == pytest.approx(1)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("shift", [-200, 0, 200])
def test_large_weights_do_not_overflow_single_precision(network, shift):
    for name in ("class_bias", "token_bias"):
        network.named(network.weights)[name] += shift
    network.named(network.weights)["gate_bias"][1] += shift
    float32_model = replace(network, weights=network.weights.astype(np.float32))
    doc = np.arange(12)[::-1]
    assert float32_model.log_likelihoods(doc, np.array([0, 12])) == pytest.approx(
        reference_log_likelihood(network, doc), rel=1e-4
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (*rng.integers(0, 12, (2, 6, 5)), rng.normal(size=(5, 4)))
    perturbations = 1e-6 * np.eye(len(network.weights))
    perturbed_weights = network.weights + perturbations, network.weights - perturbations
    losses = [
        [
            replace(network, weights=weights).backpropagate(*window)[0]
            for weights in side
        ]
        for side in perturbed_weights
    ]
    assert (window[0] == 0).any()
    np.testing.assert_allclose(
        network.backpropagate(*window)[1], np.subtract(*losses) / 2e-6, atol=1e-7
    )


def test_base_metrics_match_reference_on_edge_cases_across_blocks(spark):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, rows, ["training", "score", "block"])
    actual = score_documents(
        docs_df, "doc_id % 3 != 2", ModelSettings(frequent_words=5, block_bytes=300)
    ).collect()
    assert_base_metrics(
        actual, rows, lambda doc_id: doc_id is not None and math.fmod(doc_id, 3) != 2
    )


@pytest.mark.parametrize(
    ("rows", "training"),
    [([], True), ([(1, None), (2, " ")], True), ([(1, "a b")], False)],
)
def test_handles_empty_training_data(spark, rows, training):
    assert_base_metrics(
        score_documents(make_documents_df(spark, rows), str(training)).collect(),
        rows,
        lambda _: training,
    )


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    cycle = "north east south west up down".split() * 20
    rows = [(doc_id, " ".join(cycle[rng.randrange(6) :][:60])) for doc_id in range(300)]
    rows += [(-1, " ".join(cycle[:60])), (-2, " ".join(rng.sample(cycle[:60], 60)))]
    held_out_rows = (
        score_documents(
            make_documents_df(spark, rows), "doc_id >= 0", ModelSettings(lanes=4)
        )
        .orderBy("doc_id")
        .take(2)
    )
    shuffled, ordered = held_out_rows
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < ordered.base_score < 4 * ordered.score


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_data(
    spark, data_set
):
    actual = queries.lm_scoring(spark, data_set.folder).collect()
    assert_base_metrics(
        actual,
        read_text_rows(data_set),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2,
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
