import random

import pytest
import sentencepiece
import tokenizers

from quotemill.llm import queries
from quotemill.llm.token_counts import JsonCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_text_rows,
    tokenizer_path,
)


def reference_token_counts(rows, tokenizer_name):
    texts = [text or "" for _, text in rows]
    if tokenizer_name.endswith(".json"):
        encoded = tokenizers.Tokenizer.from_file(
            tokenizer_path(tokenizer_name)
        ).encode_batch(texts, add_special_tokens=False)
    else:
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(tokenizer_name)
        ).encode(texts)
    return sort_rows(
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    rng = random.Random(0)
    alphabet = "".join(EDGE_CASE_TEXTS[1:]) + " " * 60
    rows = [
        *make_edge_case_rows(),
        *((doc_id, "".join(rng.choices(alphabet, k=200))) for doc_id in range(200)),
        (0, "x" * 20_000),
    ]
    docs_df = make_documents_df(spark, rows, ["n_tokens", "n_bytes"])
    counts_df = count_tokens(
        docs_df, tokenizer_path(name), part_chars=1, batch_bytes=500
    )
    assert collect_sorted_tuples(counts_df) == reference_token_counts(rows, name)


def test_splitting_is_disabled_when_tokenizer_merges_across_words():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    )
    assert not JsonCounter(tokenizer.to_str().encode()).can_cut


def test_handles_empty_input_and_invalid_utf8(spark):
    path = tokenizer_path(queries.PIECE_BPE)
    assert count_tokens(make_documents_df(spark, []), path).isEmpty()
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    [(_, _, n_tokens)] = reference_token_counts(
        [(1, "a\N{REPLACEMENT CHARACTER}")], queries.PIECE_BPE
    )
    assert count_tokens(malformed_df, path).first() == (1, 2, n_tokens)


def test_query_matches_reference_tokenizer(spark, data_set):
    expected = reference_token_counts(read_text_rows(data_set), queries.PIECE_BPE)
    assert collect_sorted_tuples(queries.token_counts(spark, data_set.folder)) == [
        (*row, row[2] > 4096) for row in expected
    ]
