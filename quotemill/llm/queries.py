"""Predefined corpus queries. Each takes a session and a directory containing the ``quotemill.llm.corpus`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import assign
from quotemill.llm.bpe import encode_documents
from quotemill.llm.corpus import read_corpus_table
from quotemill.llm.decontamination import flag_contaminated
from quotemill.llm.jaccard_join import jaccard_join
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.lm_scoring import score_documents
from quotemill.llm.page_archive import archive_pages, index_pages
from quotemill.llm.quality import evaluate_quality
from quotemill.llm.sharding import assign_shards, rebalance
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.toxicity import score_toxicity, train_toxicity
from quotemill.sources.scratch import scratch_path

CONTEXT_TOKENS = 4096
SHARDS = 16
PIECE_BPE = "piece_bpe_32k.model"
WORD_BPE = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, removing any that match an earlier line exactly or within 5% or two edits."""
    return dedup_lines(read_corpus_table(spark, sf_dir).select("doc_id", "text"))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard threshold 0.8 over five-word shingles."""
    return jaccard_join(read_corpus_table(spark, sf_dir))


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a recurrent model trained on six sevenths of the corpus."""
    return score_documents(
        read_corpus_table(spark, sf_dir), training="crc32(string(doc_id)) % 7 != 2"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared scratch directory, then read them back and return the index."""
    path = scratch_path(spark, "archive")
    archive_pages(read_corpus_table(spark, sf_dir, "pages"), path)
    return index_pages(spark, path).drop("url")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length in bytes and SentencePiece tokens, and whether it exceeds the context window."""
    counts = count_tokens(read_corpus_table(spark, sf_dir), tokenizer_file(PIECE_BPE))
    return assign(counts, {"over_limit": f"n_tokens > {CONTEXT_TOKENS}"})


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a manifest of sixteen shards balanced by byte size. ``slot`` is a document's position in its shard."""
    docs = read_corpus_table(spark, sf_dir).selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    sharded = assign_shards(
        docs, rebalance(docs, scratch_path(spark, "shard-map"), SHARDS)
    )
    shard_columns = [
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    ]
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", *shard_columns
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_corpus_table(spark, sf_dir))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of the 20% ``held_out`` split."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = "crc32(string(doc_id)) % 5 = 0"
    model = train_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(f"NOT ({held_out})")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "predicted"
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, sf_dir)
    return encode_documents(
        docs, tokenizer_file(WORD_BPE), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
