import random
from collections import Counter

import numpy as np
import pytest

from quotemill.llm import quantile_sketch, queries, queries_sql
from quotemill.llm.quality import COUNT_COLUMNS, filter_quality, evaluate_quality
from tests.llm.support import (
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_table


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_quality_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "#\n", "b\r\n"], k=size)) for size in range(60)
    ]
    texts += [
        f"v w x y z {generate_text(rng, num_filler_words)} v w x y z"
        for num_filler_words in (39, 40)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows, ["words", "kept", "n_words"]).selectExpr(
        "*", "string(NULL) AS lang", "'' AS source"
    )
    evaluated_df = evaluate_quality(docs_df)
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert evaluated_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == collect_sorted_tuples(evaluated_df.filter("kept"), "doc_id")


def test_thresholds_adapt_per_source_but_not_to_single_document_sources(spark):
    rng = random.Random(0)
    doc_specs = (
        [("news", False)] * 900
        + [("code", True)] * 200
        + [("news", True), ("lone", True), ("tiny", False)]
    )
    texts = [
        generate_text(rng, 60).replace(".", " # * <>" if has_symbols else ".")
        for _, has_symbols in doc_specs
    ]
    rows = [
        (doc_id, text, "xx", source)
        for doc_id, (text, (source, _)) in enumerate(zip(texts, doc_specs))
    ]
    evaluated_df = evaluate_quality(
        spark.createDataFrame(rows, ["doc_id", "text", "lang", "source"])
    )
    assert collect_sorted_tuples(
        evaluated_df.filter("NOT kept"), "doc_id", "failed_signals"
    ) == [(1100, ["symbols"]), (1101, ["symbols"])]


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 2000)
    rows = [("all", i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    sketches_df = quantile_sketch.build_sketch(
        spark.createDataFrame(rows, ["key", "part", "x"]), ["key", "part"], "x"
    )
    actual = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches_df, ["key"]), ["key"], {"low": 0.1, "top": 1.0}
    ).first()
    expected = np.quantile(values, [0.1, 1], method="inverted_cdf")
    assert actual.n == 2000 and [actual.low, actual.top] == pytest.approx(
        expected, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_handles_empty_input(spark):
    assert filter_quality(make_documents_df(spark, [], ["lang", "source"])).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, data_set):
    evaluated_df = queries.quality_rules(spark, data_set.folder)
    assert_same_table(
        evaluated_df.drop("kept", "failed_signals").toArrow(),
        data_set.sql(queries_sql.QUALITY_COUNTS),
    )
    labeled_df = evaluated_df.join(
        spark.read.parquet(f"{data_set.folder}/labels.parquet"), "doc_id"
    ).filter("NOT base_failed")
    pass_rate_by_label = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
