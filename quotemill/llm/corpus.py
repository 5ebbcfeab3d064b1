"""Corpus table schemas and readers, and the join key that maps per-document results back to their rows."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import escape_glob
from quotemill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Composite key that distinguishes documents even when ids are null or duplicated, and sorts them by id.
DOC_KEY_COLUMNS = ["doc_key", "text_hash"]
DOC_KEY_SQL = [
    f"coalesce(bigint(doc_id), {2**63 - 1}) AS doc_key",
    "xxhash64(coalesce(text, '')) AS text_hash",
]

# Input columns for Python UDFs. Arrow requires valid UTF-8, which Spark does not guarantee.
ID_SQL = "bigint(doc_id) AS doc_id"
TEXT_SQL = "make_valid_utf8(coalesce(text, '')) AS text"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob(table_path(data_dir, table_name))
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``DOC_KEY_COLUMNS`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(*DOC_KEY_SQL, "struct(*) AS row")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents with no match in ``excluded_keys``, using an anti join on ``DOC_KEY_COLUMNS``."""
    return (
        with_doc_key(docs)
        .join(excluded_keys.select(DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
