"""Tests for toxicity scoring, using mild, synthetic insults and obfuscated variants of them."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.string_kernel import SubsequenceKernel, fit_svm, nystrom_map
from quotemill.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

INSULTS = ["blockhead", "nincompoop", "scoundrel", "dimwit"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    sentences = [
        f"{generate_text(rng, 4)[:-1]} {rng.choice(INSULTS) * toxic} {generate_text(rng, 4)}"
        for _, toxic in labels
    ]
    labels += [(0, 1), (None, 1), (1000, 1), (1003, None), (9999, 1)]
    docs_df = make_documents_df(
        spark, [*enumerate(sentences), *make_edge_case_rows()], ["toxic"]
    )
    return train_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_kernel_matches_brute_force_subsequence_enumeration():
    kernel = SubsequenceKernel()
    words = [
        "",
        "a",
        "aaaaaa",
        "banana",
        "bandana",
        "é日\U0001f33eé",
        "dimwit",
        "dimxwit",
    ]

    def compute_weights(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**gaps
                )
        return Counter(
            {
                key: value / np.linalg.norm(list(weights.values()))
                for key, value in weights.items()
            }
        )

    cosines = [
        [
            sum(
                value * compute_weights(b)[key]
                for key, value in compute_weights(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    gram = kernel.matrix(pa.array(words), pa.array(words))
    np.testing.assert_allclose(gram, np.array(cosines) ** kernel.degree, atol=1e-6)
    features = gram @ nystrom_map(gram)
    np.testing.assert_allclose(features @ features.T, gram, atol=1e-5)


def test_svm_finds_maximum_margin():
    weights, bias = fit_svm(
        np.array([[1.0, 5], [1, -5], [9, 0], [-1, 0], [-7, 3]]),
        np.arange(5) < 3,
        cost=1e6,
    )
    assert [*weights, bias] == pytest.approx([1, 0, 0], abs=1e-3)


def test_detects_insults_when_obfuscated_or_in_long_documents(spark, model):
    rng = random.Random(1)
    variants = [
        "BLOCKHEAD!",
        "blockxhead",
        "nincoompooop",
        "scoundrl",
        "d.i.m.w.i.t",
        "d i m w i t",
        "sco*und-rel",
    ]
    texts = [
        f"{generate_text(rng, 30)} {variant} {generate_text(rng, 30)}"
        for variant in variants
    ]
    texts.append(generate_text(rng, 30_000, 30_000) + " dimwit")
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (doc_id, 1) for doc_id in range(len(texts))
    ]


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    scored_rows = score_toxicity(
        make_documents_df(
            spark, make_edge_case_rows(), ["score", "predicted"]
        ).repartition(12),
        model,
    ).collect()
    assert sort_rows((row.doc_id, row.predicted) for row in scored_rows) == sort_rows(
        (doc_id, 0) for doc_id, _ in make_edge_case_rows()
    )
    assert all(
        0 <= row.score < 0.5 and (row.score == 0) == (row.doc_id in (1000, 1001, 1002))
        for row in scored_rows
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_trains_with_empty_or_single_class_labels(spark, labels, predicted):
    docs_df = make_documents_df(spark, [(1, "you dimwit")])
    trained_model = train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert score_toxicity(docs_df, trained_model).first().predicted == predicted


def test_query_is_accurate_on_held_out_documents(spark, data_set):
    labels_df = spark.read.parquet(f"{data_set.folder}/labels.parquet")
    rows = (
        queries.toxicity(spark, data_set.folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.93
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.7
