"""Counts tokens per document by batch encoding in an Arrow UDF that returns only the lengths."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import BATCH_BYTES, balanced_ranges, python_strings
from quotemill.llm.corpus import TEXT_SQL
from quotemill.llm.sharing import broadcast_factory, read_tokenizer_file

# A single space between two non-whitespace characters. SentencePiece also treats its U+2581 marker as a space.
_BOUNDARY_PATTERN = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


class SentencePieceCounter:
    """Token counter for a SentencePiece model. Texts are safe to split if no piece spans a word boundary."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self.can_cut = not any(re.search("[^▁][▁ ]", piece) for piece in pieces)
        self.adds_space = self._model.normalize("a").startswith("▁")

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]


class JsonCounter:
    """Token counter for a ``tokenizers`` file. Texts are safe to split if its pre-tokenizer splits before every word."""

    adds_space = False

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = json.loads(content)["added_tokens"]
        probe_words = ["It's", " 12", " 3", " words,", " (or", " so)", " -", " é."]
        self.can_cut = self._split("".join(probe_words)) == [
            part for word in probe_words for part in self._split(word)
        ]
        self.can_cut &= not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    part_chars: int = 1024,
    batch_bytes: int = 1 << 18,
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` for each ``doc_id``, using a SentencePiece ``.model`` or a ``.json`` file.

    The count matches the tokenizer library's for the whole text, without added special tokens, truncation or padding.
    Null and empty texts count 0, malformed UTF-8 counts as replacement characters, and each row is counted
    independently, regardless of its id. No shuffle is required.
    """
    n_tokens = token_count(
        docs.sparkSession, F.col("text"), tokenizer_path, part_chars, batch_bytes
    )
    docs_with_size = docs.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", TEXT_SQL
    )
    return docs_with_size.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def token_count(
    spark: SparkSession,
    text: Column,
    tokenizer_path: str,
    part_chars: int,
    batch_bytes: int,
) -> Column:
    """Return a column expression that counts the tokens in each text.

    Texts are split into parts of about ``part_chars`` where that cannot change the count, and the parts are encoded
    in batches of about ``batch_bytes``. A task therefore holds the token ids of one batch, however long its texts are.
    """
    if min(part_chars, batch_bytes) < 1:
        raise ValueError("part_chars and batch_bytes must be positive")
    counter_cls = (
        JsonCounter if str(tokenizer_path).endswith(".json") else SentencePieceCounter
    )
    get_counter = broadcast_factory(
        spark, counter_cls, read_tokenizer_file(tokenizer_path)
    )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counter, texts, totals = (
            get_counter(),
            texts.fill_null(""),
            np.zeros(len(texts), np.int64),
        )
        for row_start, row_stop in balanced_ranges(
            pc.binary_length(texts), BATCH_BYTES
        ):
            indexed = enumerate(python_strings(texts[row_start:row_stop]), row_start)
            rows, parts = zip(
                *(
                    (row, part)
                    for row, text in indexed
                    for part in _split_text(text, counter, part_chars)
                )
            )
            for start, stop in balanced_ranges(
                [len(part.encode()) for part in parts], batch_bytes
            ):
                np.add.at(
                    totals,
                    list(rows[start:stop]),
                    counter.lengths(list(parts[start:stop])),
                )
        return pa.array(totals)

    return count_tokens_udf(text)


def _split_text(
    text: str, counter: SentencePieceCounter | JsonCounter, part_chars: int
) -> Iterator[str]:
    """Split at the first safe boundary after every ``part_chars`` characters. A span without one is left unsplit."""
    start = 0
    while counter.can_cut and (
        boundary := _BOUNDARY_PATTERN.search(text, start + part_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.end() if counter.adds_space else boundary.start()
    yield text[start:]
