import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.backtracking import MergeEncoder
from quotemill.llm.bpe import WordEndTokenizer, decode_documents, encode_documents
from tests.llm.support import (
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_text_rows,
    tokenizer_path,
)

PATH = tokenizer_path(queries.WORD_BPE)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def ours():
    return WordEndTokenizer(Path(PATH).read_bytes())


def reference_round_trips(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens[:9]), rng.choice(tokens)
        if "".join(pair := pair[:: rng.choice([1, -1])]) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = MergeEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for size in range(1, 60):
        parts = list(word := "".join(rng.choices("aab", k=size)))
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert [tokens[token_id] for token_id in encoder.encode(word)] == parts


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_round_trip_matches_reference_on_arbitrary_text(library, ours, texts):
    ids = ours.encode(pa.array(texts))
    expected = [row[1:] for row in reference_round_trips(library, enumerate(texts))]
    assert list(zip(ids.to_pylist(), ours.decode(ids).to_pylist())) == expected


def test_encoding_matches_reference_on_latin_characters_and_full_vocabulary(
    library, ours
):
    texts = [f"a{chr(code_point)}'s{chr(code_point)}" for code_point in range(0x300)]
    texts += [" ".join(token.removesuffix("</w>") * 2 for token in library.get_vocab())]
    assert ours.encode(pa.array(texts)).to_pylist() == [
        ids for _, ids, _ in reference_round_trips(library, enumerate(texts))
    ]


def test_round_trip_matches_reference_on_edge_cases_and_very_long_words(spark, library):
    rows = [*make_edge_case_rows(), (1, "ab" * 50_000), (2, "a" * 30_001)]
    encoded_df = encode_documents(
        make_documents_df(spark, rows, ["ids", "decoded"]), PATH, with_decoded=True
    )
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        reference_round_trips(library, rows)
    )
    assert encode_documents(make_documents_df(spark, []), PATH).isEmpty()


def test_decoding_skips_null_and_unknown_ids(spark, library):
    rows = [(1, None), (2, []), (None, [320, None, -1, 49_407, 49_408, 2**40, 65])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<BIGINT>"), PATH
    )
    expected_text = library.decode([320, 49_407, 65], skip_special_tokens=False)
    assert collect_sorted_tuples(decoded_df) == [
        (1, ""),
        (2, ""),
        (None, expected_text),
    ]


def test_round_trip_is_lossless_without_end_of_word_suffix(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    encoded_df = encode_documents(make_documents_df(spark, make_edge_case_rows()), path)
    expected = reference_round_trips(
        tokenizers.Tokenizer.from_file(path), make_edge_case_rows()
    )
    assert collect_sorted_tuples(encoded_df) == sort_rows(row[:2] for row in expected)
    assert collect_sorted_tuples(decode_documents(encoded_df, path)) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    tokenizers.Tokenizer(tokenizers.models.WordPiece({"a": 0})).save(
        str(tmp_path / "pieces.json")
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        encode_documents(make_documents_df(spark, []), str(tmp_path / "pieces.json"))


def test_query_matches_reference_tokenizer(spark, data_set, library):
    expected = [
        (
            doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, ids, decoded in reference_round_trips(
            library, read_text_rows(data_set)
        )
    ]
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, data_set.folder)
    ) == sort_rows(expected)
