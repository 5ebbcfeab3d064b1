"""Byte-pair encoding (BPE) of documents: a backtracking encoder and an offset-table decoder."""

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from quotemill.llm import batches
from quotemill.llm.backtracking import END, MergeEncoder
from quotemill.llm.corpus import ID_SQL, TEXT_SQL
from quotemill.llm.sharing import broadcast_factory, read_tokenizer_file

# Limits of the per-process LRU cache of token ids: the number of pieces and the maximum length of a cached piece.
REMEMBERED_PIECES, REMEMBERED_CHARS = 1 << 16, 64

# Matches everything except short words of Latin letters and ASCII symbols, which all Unicode versions treat alike.
_UNUSUAL_WORD_PATTERN = rf"[^!-~\x{{00c0}}-\x{{017f}}]|^.{{{REMEMBERED_CHARS}}}"

_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return the token ``ids`` for each ``doc_id`` and, optionally, the round-tripped ``decoded`` text.

    The tokenizer file must be a ``tokenizers`` byte-level BPE, with or without an end-of-word suffix. The output
    matches that library's with no added special tokens, truncation or padding, so special token strings in a text are
    encoded as those tokens. Null or empty text yields no ids. Rows are encoded independently, regardless of their id,
    and no shuffle is needed.
    """
    get_tokenizer = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(
            input_batches, batches.BATCH_BYTES // 2
        ):
            ids = get_tokenizer().encode(batch["text"])
            decoded = {"decoded": get_tokenizer().decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if with_decoded else ""
    )
    return docs.selectExpr(ID_SQL, TEXT_SQL).mapInArrow(encode_batches, schema)


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the token ``ids`` of each ``doc_id`` into a ``decoded`` text column.

    If the tokenizer uses an end-of-word suffix, tokens are joined with spaces. Null or unknown ids are skipped, and a
    null list decodes to an empty string.
    """
    get_tokenizer = _broadcast_tokenizer(encoded_docs, tokenizer_path)

    def decode_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            for start, stop in batches.balanced_ranges(
                batch["ids"].value_lengths(), batches.BATCH_BYTES // 4
            ):
                chunk = batch[start:stop]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": get_tokenizer().decode(chunk["ids"]),
                    }
                )

    ids_sql = "try_cast(coalesce(ids, array()) AS ARRAY<INT>) AS ids"
    return encoded_docs.selectExpr(ID_SQL, ids_sql).mapInArrow(
        decode_batches, "doc_id BIGINT, decoded STRING"
    )


class ByteTokenizer:
    """Encodes and decodes Arrow arrays by a byte-level BPE.

    The library only normalizes a text and finds its pieces, since Unicode versions differ about rare letters.
    """

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix") or ""

        def mark_word_end(text: str) -> str:
            return (
                text.removesuffix(suffix) + END
                if suffix and text.endswith(suffix)
                else text
            )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        vocab = {
            mark_word_end(text): token_id for text, token_id in model["vocab"].items()
        }
        self._encoder = MergeEncoder(vocab, [(a, mark_word_end(b)) for a, b in merges])
        self._end = mark_word_end(suffix)
        self._remembered = lru_cache(REMEMBERED_PIECES)(self._piece_ids)

        hf_tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._normalize = (
            str
            if hf_tokenizer.normalizer is None
            else hf_tokenizer.normalizer.normalize_str
        )
        self._splitting = spec["pre_tokenizer"]
        self._find_pieces = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._split_specials = regex.compile(
            r"(\L<specials>)", specials=self._specials
        ).split

        # In the vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
        unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self._alphabet = "".join(
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        )
        token_bytes = {
            token_id: self._spell(text) for text, token_id in model["vocab"].items()
        }
        token_bytes |= {
            token_id: text.encode() for text, token_id in self._specials.items()
        }
        self._token_table = pa.array(
            [token_bytes.get(token_id) for token_id in range(max(token_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _unpack_token_ids(
            [self._text_ids(text) for text in batches.python_strings(texts)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in self._gather(ids, b"").to_pylist()
            ],
            pa.string(),
        )

    def _spell(self, token: str) -> bytes:
        return bytes(map(self._alphabet.index, token))

    def _gather(self, ids: pa.ListArray, separator: bytes) -> pa.Array:
        """Look up ``ids`` in the token table (one buffer plus per-token start offsets) and join each row's bytes."""
        flat_ids = np.asarray(ids.flatten().fill_null(-1))
        unknown_id = len(self._token_table) - 1
        tokens = self._token_table.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = batches.lengths_to_offsets(ids.value_lengths())
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        return pc.binary_join(
            batches.list_array(offsets, tokens.drop_null()), separator
        )

    def _text_ids(self, text: str) -> bytes:
        packed_ids = []
        for part in self._split_specials(text) if self._specials else [text]:
            if part in self._specials:
                packed_ids.append(array("i", [self._specials[part]]).tobytes())
                continue
            for piece, _ in self._find_pieces(self._normalize(part)):
                packed_ids.append(
                    (
                        self._remembered
                        if len(piece) <= REMEMBERED_CHARS
                        else self._piece_ids
                    )(piece)
                )
        return b"".join(packed_ids)

    def _piece_ids(self, piece: str) -> bytes:
        return array("i", self._encoder.encode(piece + self._end)).tobytes()


class WordEndTokenizer(ByteTokenizer):
    """A lowercasing BPE with an end-of-word suffix.

    Whitespace only separates words, so each distinct word is encoded once.
    """

    def encode(self, texts: pa.Array) -> pa.ListArray:
        find_pieces = regex.compile(
            self._splitting["pretokenizers"][0]["pattern"]["Regex"]
        ).findall

        def encode_fast(word: str) -> bytes:
            ids = b""
            for piece in find_pieces(word.lower()):
                byte_piece = (
                    piece
                    if piece.isascii()
                    else piece.encode().decode("latin-1").translate(self._alphabet)
                )
                ids += self._remembered(byte_piece)
            return ids

        words = batches.split_words(texts)
        pattern = "|".join([_UNUSUAL_WORD_PATTERN, *map(regex.escape, self._specials)])
        slow_path_mask = np.asarray(
            pc.match_substring_regex(words.vocabulary, pattern)
        ).tolist()
        distinct = zip(
            batches.python_strings(words.vocabulary), slow_path_mask, strict=True
        )
        return words.expand(
            _unpack_token_ids(
                [
                    self._text_ids(word) if slow else encode_fast(word)
                    for word, slow in distinct
                ]
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return self._gather(ids, b" ").view(pa.string())

    def _spell(self, token: str) -> bytes:
        return token.encode()


def _unpack_token_ids(packed_ids: list[bytes]) -> pa.ListArray:
    ids, offsets = batches.unpack(pa.array(packed_ids, pa.binary()), np.int32)
    return batches.list_array(offsets, ids)


def _broadcast_tokenizer(
    df: DataFrame, tokenizer_path: str
) -> Callable[[], ByteTokenizer]:
    """Broadcast a tokenizer and return its loader. Raise ``ValueError`` if neither class supports the file."""
    spec = json.loads(content := read_tokenizer_file(tokenizer_path))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    step_types = [(step.get("type"), step.get("invert")) for step in steps]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]
    ]
    if has_word_ends := model.get("end_of_word_suffix"):
        unsupported += [
            spec["decoder"],
            steps[-1].get("add_prefix_space"),
            steps[-1].get("use_regex"),
        ]
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        is_compatible = normalizers == _WORD_END_NORMALIZERS and step_types[:-1] == [
            ("Split", True)
        ]
    else:
        is_compatible = (
            model["type"] == "BPE"
            and (spec["decoder"] or {}).get("type") == "ByteLevel"
        )
    if not is_compatible or any(unsupported) or step_types[-1] != ("ByteLevel", None):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE")
    return broadcast_factory(
        df.sparkSession, WordEndTokenizer if has_word_ends else ByteTokenizer, content
    )
