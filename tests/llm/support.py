"""Helpers for building small test corpora. All texts defined here are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de ki lo mu na pe ri so tu va we é ßa ño".split()

# Null and empty text, unusual whitespace, control characters, and Unicode casing and normalization edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces \n\n and\r\nbreaks\t ",
    "no\xa0break \N{EM SPACE} \N{LINE SEPARATOR} \x85 \x1c \x00 \N{ZERO WIDTH NO-BREAK SPACE}",
    "ΟΔΟΣ İstanbul Straße ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x ﬁn 日本語のテキスト \U0001f33e ½²",
    "it's I'LL 12,345.6 <s></s> <unk> a<|endoftext|>b <|ENDOFTEXT|> ▁ a▁ b ▁c </w> aaaaaaaaaaaaaaaaa !!!!!!!",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, words_per_line: int = 12) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, num_words, words_per_line)
    )


def make_edge_case_rows(
    first_id: int = 1000, long_text_words: int = 20_000
) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, and duplicate, null and negative IDs."""
    rng = random.Random(7)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, long_text_words, long_text_words // 2),
                generate_text(rng, 40),
            ],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (-5, generate_text(rng, 30)),
    ]


def make_documents_df(spark, rows, conflicting_columns=()):
    """Build a DataFrame from (doc_id, text) rows, adding each of ``conflicting_columns`` with its name as its value."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {"doc_id": pa.array(ids, "int64"), "text": pa.array(texts, "string")}
    extra_columns = ["row", "doc_key", "text_hash", "a.b", *conflicting_columns]
    return spark.createDataFrame(
        pa.table(
            columns
            | {name: pa.array([name] * len(rows), "string") for name in extra_columns}
        )
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect rows as tuples in a null-safe sort order, for comparison with ``sort_rows`` output."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_text_rows(data_set, table: str = "documents") -> list[tuple]:
    """Read (id, text) tuples from a table in the shared dataset."""
    return list(
        zip(
            *pq.read_table(f"{data_set.folder}/{table}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
