"""Scores documents with a GRU language model trained on the corpus itself.

The network predicts over a fixed set of symbols. Each frequent word has a dedicated symbol. All other words are
hashed by prefix into shared symbols, whose probability is divided among them by word count. This keeps the network
small, while the vocabulary covers the whole corpus and is never collected to the driver.

Texts are split once, into dictionary-encoded blocks. Only each block's distinct words are shuffled for counting,
so even a very common word costs just one entry per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.functions.sql import aggregate, literal
from quotemill.llm import batches
from quotemill.llm.corpus import ID_SQL, TEXT_SQL
from quotemill.llm.gru import Adam, Gru
from quotemill.llm.sharing import Materializer, materialize, workspace

_TEXT_FIELDS = {"doc_id": pa.int64(), "training": pa.bool_(), "text_codes": pa.binary()}
_WORD_FIELDS = {
    "bucket": pa.int64(),
    "words": pa.string(),
    "codes": pa.binary(),
    "counts": pa.binary(),
}
_BLOCK_SCHEMA = pa.schema({"block": pa.int64()} | _TEXT_FIELDS | _WORD_FIELDS)

# Cumulative fractions that assign each training document to one phase. Weights are averaged across tasks after
# each phase. The short early phases align the hidden representations before the tasks' models diverge.
_PHASE_ENDS = (1 / 16, 1 / 4, 1)


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. ``lanes`` is the batch size and ``window`` the backpropagation length."""

    frequent_words: int = 511
    shared_symbols: int = 512
    classes: int = 24
    hidden: int = 16
    lanes: int = 256
    window: int = 16
    rate: float = 0.02
    epochs: int = 1
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            min(vars(self).values()) <= 0
            or self.frequent_words + self.shared_symbols >= 1 << 16
        ):
            raise ValueError(
                "every setting must be positive, with fewer than 65,536 symbols in all"
            )


@dataclass(frozen=True)
class SymbolTable:
    """Maps words to model tokens. ``mass`` holds each token's training count, with add-one smoothing per word."""

    frequent: list[str]
    shared: int
    tokens: np.ndarray | None = None
    mass: np.ndarray | None = None

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's symbol id. Id 0 is end-of-text, followed by shared symbols and then frequent words."""
        rank = np.asarray(
            pc.index_in(words, pa.array(self.frequent, words.type)).fill_null(-1)
        )
        prefix_buckets = (
            batches.hash_strings(pc.utf8_slice_codeunits(words, 0, 2)) % self.shared
        )
        return 1 + np.where(
            rank >= 0, self.shared + rank, prefix_buckets.astype(np.int64)
        )


def score_documents(
    docs: DataFrame, training: str = "true", settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the documents matching the SQL condition ``training``, then score every document.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended. Returns
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10 probabilities of the
    whole text: ``base_score`` from a unigram model with add-one smoothing, and ``score`` from the network.

    A null or blank text has only the end-of-text token. Rows whose condition is null are held out, and duplicate
    rows each count. With no training data, ``base_score`` is 0 and ``score`` comes from the untrained network.
    """
    texts = docs.selectExpr(
        ID_SQL, f"coalesce({training}, false) AS training", TEXT_SQL
    )
    total_bytes, n_train_docs = texts.selectExpr(
        "coalesce(sum(octet_length(text)), 0)", "count_if(training)"
    ).first()
    with workspace(docs.sparkSession) as persist:
        n_buckets = total_bytes // settings.block_bytes + 1
        blocks = persist(
            _encode_blocks(texts, n_buckets, settings.block_bytes), compression="zstd"
        )
        words = blocks.where("bucket IS NOT NULL").select("block", *_WORD_FIELDS)
        symbols, n_train_tokens, vocab_size = _build_symbol_table(
            words, n_train_docs, settings, persist
        )
        encoded = blocks.where("bucket IS NULL").select("block", *_TEXT_FIELDS)
        tokenized = persist(
            _tokenize(
                encoded, _look_up_words(words, symbols), symbols.mass, n_train_docs
            )
        )

        model = Gru.from_counts(symbols.mass, settings.classes, settings.hidden)
        scored = _score_tokenized(
            _train(model, tokenized.where("training"), settings), tokenized
        )
        baseline = f"log_counts - n_tokens * {literal(math.log10(n_train_tokens + vocab_size + 1))} AS base_score"
        counts = ["n_tokens", "n_known", f"{n_train_tokens}L AS train_tokens"]
        return materialize(
            scored.selectExpr(
                "doc_id", "NOT training AS held_out", *counts, baseline, "score"
            ),
            "lm-scores",
        )


def _encode_blocks(texts: DataFrame, n_buckets: int, block_bytes: int) -> DataFrame:
    """Dictionary-encode each block into one row of word codes per text and one row of word counts per hash bucket."""

    def encode_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = enumerate(
            batches.rebatch_by_text_bytes(input_batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        )
        for block_id, batch in blocks:
            vocabulary, codes, offsets = batches.split_words(
                pc.ascii_lower(batch["text"])
            )
            is_training = np.repeat(np.asarray(batch["training"]), np.diff(offsets))
            counts = np.bincount(codes[is_training], minlength=len(vocabulary)).astype(
                np.int32
            )
            word_buckets = (batches.hash_strings(vocabulary) % n_buckets).astype(
                np.int64
            )
            order = np.argsort(word_buckets).astype(np.int32)
            bucket_ids, sizes = np.unique(word_buckets[order], return_counts=True)
            bounds = batches.lengths_to_offsets(sizes)
            words = pc.binary_join(
                batches.list_array(bounds, vocabulary.take(order).cast(pa.string())),
                " ",
            )
            for fields, columns in (
                (
                    _TEXT_FIELDS,
                    [batch["doc_id"], batch["training"], batches.pack(codes, offsets)],
                ),
                (
                    _WORD_FIELDS,
                    [
                        bucket_ids,
                        words,
                        batches.pack(order, bounds),
                        batches.pack(counts[order], bounds),
                    ],
                ),
            ):
                null_columns = {
                    field.name: pa.nulls(len(columns[0]), field.type)
                    for field in _BLOCK_SCHEMA
                }
                data_columns = dict(
                    zip(fields, columns, strict=True),
                    block=np.full(len(columns[0]), block_id),
                )
                yield pa.record_batch(null_columns | data_columns, schema=_BLOCK_SCHEMA)

    return texts.mapInArrow(encode_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _sum_bucket(bucket: pa.Table) -> tuple[batches.Words, np.ndarray]:
    """Return a bucket's words from all blocks, and the corpus-wide count of each distinct word."""
    words = batches.split_words(bucket["words"].combine_chunks())
    counts, _ = batches.unpack(bucket["counts"].combine_chunks(), np.int32)
    return words, np.bincount(words.codes, counts).astype(np.int64)


def _build_symbol_table(
    words: DataFrame, n_train_docs: int, settings: ModelSettings, persist: Materializer
) -> tuple[SymbolTable, int, int]:
    """Return the symbol table and the total and distinct counts of training tokens."""

    def count_words(bucket: pa.Table) -> pa.Table:
        bucket_words, counts = _sum_bucket(bucket)
        shared_symbols = SymbolTable([], settings.shared_symbols).of(
            bucket_words.vocabulary
        )
        return pa.table(
            {"word": bucket_words.vocabulary, "symbol": shared_symbols, "n": counts}
        ).filter(counts > 0)

    by_bucket = words.select("bucket", "words", "counts").groupBy("bucket")
    vocabulary = persist(
        by_bucket.applyInArrow(count_words, "word STRING, symbol BIGINT, n BIGINT")
    )
    top_words = (
        vocabulary.orderBy(F.desc("n"), "word").limit(settings.frequent_words).collect()
    )
    totals = aggregate(
        vocabulary, ["symbol"], {"n": "sum(n)", "words": "count(*)"}
    ).collect()

    # Each shared symbol starts with a pseudocount of 1 for out-of-vocabulary words.
    mass = np.array(
        [
            n_train_docs + 1,
            *[1] * settings.shared_symbols,
            *(row.n + 1 for row in top_words),
        ],
        np.int64,
    )
    for row in totals:
        mass[row.symbol] += row.n + row.words
    for row in top_words:
        mass[row.symbol] -= row.n + 1
    order = np.concatenate([[0], 1 + np.argsort(-mass[1:], kind="stable")])
    tokens = np.argsort(order).astype(np.uint16)
    symbols = SymbolTable(
        [row.word for row in top_words], settings.shared_symbols, tokens, mass[order]
    )
    return (
        symbols,
        n_train_docs + sum(row.n for row in totals),
        (n_train_docs > 0) + sum(row.words for row in totals),
    )


def _look_up_words(words: DataFrame, symbols: SymbolTable) -> DataFrame:
    """Look up the corpus-wide counts and token ids of each block's words."""

    def look_up(bucket: pa.Table) -> pa.Table:
        (vocabulary, codes, offsets), counts = _sum_bucket(bucket)
        tokens = symbols.tokens[symbols.of(vocabulary)]
        columns = {
            "counts": batches.pack(counts[codes], offsets),
            "tokens": batches.pack(tokens[codes], offsets),
        }
        return pa.table({"block": bucket["block"], "codes": bucket["codes"]} | columns)

    return words.groupBy("bucket").applyInArrow(
        look_up, "block BIGINT, codes BINARY, counts BINARY, tokens BINARY"
    )


def _tokenize(
    encoded: DataFrame, word_lookup: DataFrame, mass: np.ndarray, n_train_docs: int
) -> DataFrame:
    """Compute each text's ``tokens`` and the aggregates that depend on word counts.

    ``score`` holds only the log10 probability of the words given their symbols.
    """

    def tokenize_block(texts: pa.Table, lookup: pa.Table) -> pa.Table:
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return batches.unpack(lookup[name].combine_chunks(), dtype)[0]

        # Code -1 is the end-of-text sentinel.
        order = np.argsort(unpack_column("codes", np.int32))
        counts = np.append(unpack_column("counts", np.int64)[order], n_train_docs)
        tokens = np.append(unpack_column("tokens", np.uint16)[order], np.uint16(0))
        codes, offsets = batches.unpack(texts["text_codes"].combine_chunks(), np.int32)
        codes, offsets = np.insert(
            codes.astype(np.intp), offsets[1:], -1
        ), offsets + np.arange(len(offsets))
        word_stats = {
            "n_known": (counts > 0).astype(np.int64),
            "log_counts": np.log10(counts + 1),
            "score": np.log10((counts + 1) / mass[tokens]),
        }
        doc_stats = {
            name: np.add.reduceat(values[codes], offsets[:-1])
            for name, values in word_stats.items()
        }
        doc_columns = {
            "doc_id": texts["doc_id"],
            "training": texts["training"],
            "n_tokens": np.diff(offsets),
        }
        return pa.table(
            doc_columns | doc_stats | {"tokens": batches.pack(tokens[codes], offsets)}
        )

    stat_fields = "n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, score DOUBLE"
    schema = f"doc_id BIGINT, training BOOLEAN, {stat_fields}, tokens BINARY"
    return (
        encoded.groupBy("block")
        .cogroup(word_lookup.groupBy("block"))
        .applyInArrow(tokenize_block, schema)
    )


def _train(model: Gru, tokenized: DataFrame, settings: ModelSettings) -> Gru:
    split_key = "pmod(xxhash64(doc_id, n_tokens), 1024) / 1024"
    for start, end in [*zip((0, *_PHASE_ENDS), _PHASE_ENDS)] * settings.epochs:
        model = _train_phase(
            model,
            tokenized.where(f"{start} <= {split_key} AND {split_key} < {end}"),
            settings,
        )
    return model


def _train_phase(model: Gru, tokenized: DataFrame, settings: ModelSettings) -> Gru:
    """Train one model replica per partition and average the weights. Only the average is collected to the driver."""

    def train_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        replica = replace(model, weights=model.weights.copy())
        optimizer = Adam(settings.rate)
        n_tokens = 0
        for batch in input_batches:
            tokens, _ = batches.unpack(batch["tokens"], np.uint16)
            replica.train(tokens, optimizer, settings.lanes, settings.window)
            n_tokens += len(tokens)
        if n_tokens:
            size = len(replica.weights)
            yield pa.record_batch(
                {
                    "place": np.arange(size),
                    "weight": replica.weights,
                    "seen": np.full(size, n_tokens),
                }
            )

    replicas = tokenized.select("tokens").mapInArrow(
        train_partition, "place BIGINT, weight FLOAT, seen BIGINT"
    )
    mean = (
        aggregate(
            replicas, ["place"], {"weight": "sum(double(weight) * seen) / sum(seen)"}
        )
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(model, weights=np.asarray(mean["weight"], np.float32))
        if len(mean)
        else model
    )


def _score_tokenized(model: Gru, tokenized: DataFrame) -> DataFrame:
    def score_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            log_probs = model.log_likelihoods(
                *batches.unpack(batch["tokens"], np.uint16)
            ) / math.log(10)
            yield batch.drop_columns(["score", "tokens"]).append_column(
                "score", pc.add(batch["score"], log_probs)
            )

    return tokenized.mapInArrow(score_partition, tokenized.drop("tokens").schema)
