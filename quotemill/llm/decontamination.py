"""Detects benchmark items in documents, including copies with changed numbers, names or units.

Token windows (n-grams) from both sides are joined by hash, both verbatim and as templates. A fixed-size Bloom filter
prunes document windows that cannot match, so the corpus is scanned once and its text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate, assign, literal
from quotemill.llm import batches, templates
from quotemill.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SQL,
    TEXT_SQL,
    exclude_documents,
)
from quotemill.llm.sharing import materialize, workspace

# Log2 of the Bloom filter's size in 64-bit words (8 MB). A huge benchmark only sends more false positives to the join.
_FILTER_BITS = 20

_WINDOW_SCHEMA = "width BIGINT, place BIGINT, window BIGINT, slots ARRAY<BIGINT>"
_ITEM_COLUMNS = ["item_id", "item_hash", "item_tokens"]


@dataclass(frozen=True)
class ContaminationRule:
    """An item has leaked if matching windows cover ``min_share`` of its tokens, or ``enough_tokens`` of them.

    Items shorter than ``window`` tokens must match in full, and those under ``shortest_item`` are ignored as too short
    to be meaningful. A template window that is mostly slots is widened until it contains half a ``window`` of literal
    tokens or spans the whole item. An item made up entirely of slots only matches verbatim.
    """

    window: int = 8
    min_share: float = 0.5
    enough_tokens: int = 13
    shortest_item: int = 5

    def __post_init__(self) -> None:
        if not (1 <= self.shortest_item <= self.window and 0 <= self.min_share <= 1):
            raise ValueError(
                "shortest_item must be from 1 to window, and min_share from 0 to 1"
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag whether each document is ``contaminated`` by items of ``benchmark``, which has ``item_id`` and ``text``.

    The result also has the leaked ``item_ids``, their maximum ``coverage``, and whether any was ``reparameterised``.
    Matching ignores case and punctuation. Changed slots must be substituted consistently: names and units must map
    one-to-one between item and document. Numbers must too, but one conflict is allowed as it may be a coincidence.

    Null and empty texts never match on either side, and an empty benchmark flags nothing. Coverage thresholds are
    inclusive. Duplicate rows get the same result, and a null ``item_id`` is omitted from ``item_ids``.
    """
    summary_aggs = {
        "item_ids": "sort_array(collect_set(item_id))",
        "coverage": "max(covered / item_tokens)",
        "reparameterised": "max(covered > verbatim)",
    }
    leaks = aggregate(
        _find_leaked_items(docs, benchmark, rule), DOC_KEY_COLUMNS, summary_aggs
    )
    return (
        docs.selectExpr("doc_id", *DOC_KEY_SQL)
        .join(leaks, DOC_KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0) AS coverage",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, preserving all columns."""
    return exclude_documents(docs, _find_leaked_items(docs, benchmark, rule))


def _find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document and leaked item, with the item's ``covered`` and ``verbatim`` token counts."""
    with workspace(docs.sparkSession) as materializer:
        item_windows = materializer(_item_windows(benchmark, rule))
        matches = (
            _document_windows(docs, item_windows, rule)
            .drop("width")
            .join(item_windows, "window")
        )
        span_sql = "sequence(item_place, item_place + width - 1)"
        matches = assign(matches, {"shift": "place - item_place", "span": span_sql})

        # Windows with the same shift form one occurrence of the item, so these arrays are bounded by the item length.
        occurrence_aggs = {
            "covered": "array_distinct(flatten(collect_set(span)))",
            "verbatim": "array_distinct(flatten(collect_set(if(slots = item_slots, span, NULL))))",
            "bindings": "array_distinct(flatten(collect_set(arrays_zip(item_slots, slots))))",
        }
        occurrences = aggregate(
            matches, [*DOC_KEY_COLUMNS, *_ITEM_COLUMNS, "shift"], occurrence_aggs
        )
        is_consistent = f"{_count_binding_conflicts('!=')} = 0 AND {_count_binding_conflicts('=')} <= 1"
        tokens_sql = f"""transform(verbatim, token -> struct(token, true AS is_verbatim)) || transform(
            if({is_consistent}, array_except(covered, verbatim), array()), token -> struct(token, false AS is_verbatim))"""
        token_hits = occurrences.selectExpr(
            *DOC_KEY_COLUMNS, *_ITEM_COLUMNS, f"inline({tokens_sql})"
        )
        token_hits = aggregate(
            token_hits,
            [*DOC_KEY_COLUMNS, *_ITEM_COLUMNS, "token"],
            {"is_verbatim": "max(is_verbatim)"},
        )
        items = aggregate(
            token_hits,
            [*DOC_KEY_COLUMNS, *_ITEM_COLUMNS],
            {"covered": "count(*)", "verbatim": "count_if(is_verbatim)"},
        )
        is_leaked = f"covered >= {rule.enough_tokens} OR covered / item_tokens >= {literal(float(rule.min_share))}"
        return materialize(items.filter(is_leaked), "leaks")


def _count_binding_conflicts(operator: str) -> str:
    """Return SQL counting distinct bindings beyond a one-to-one mapping, for numbers (``=``) or other slots (``!=``)."""
    pairs = (
        f"filter(bindings, pair -> (pair.item_slots & 3) {operator} {templates.NUMBER})"
    )
    return f"size({pairs}) - least(size(array_distinct({pairs}.item_slots)), size(array_distinct({pairs}.slots)))"


def _iter_item_windows(
    tokens: templates.Tokens, rule: ContaminationRule
) -> Iterator[tuple[bool, dict]]:
    """Yield groups of benchmark item windows as ``(is_widened, windows)`` tuples."""
    lengths = np.diff(tokens.offsets)
    base_widths = np.minimum(lengths, rule.window)
    for width, is_template, hashes in tokens.windows(
        range(rule.shortest_item, rule.window + 1)
    ):
        starts = np.flatnonzero(np.repeat(base_widths, lengths) == width)
        if is_template:
            starts = np.setdiff1d(starts, tokens.slot_dense(width))
        yield False, tokens.describe(starts, width, is_template, hashes[starts])

    literal_counts = np.diff(tokens.literals_before()[tokens.offsets])
    has_few_literals = (2 * literal_counts < base_widths) & (
        lengths >= rule.shortest_item
    )
    full_item_spans = tokens.offsets[:-1][has_few_literals], lengths[has_few_literals]
    for is_widened, spans in (
        (True, tokens.widened(rule.window)),
        (False, full_item_spans),
    ):
        yield is_widened, tokens.describe(
            *spans, True, batches.hash_spans(tokens.masked(), *spans)
        )


def _item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    def extract_windows(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(input_batches, 1 << 20):
            tokens = templates.tokenize(batch["text"])
            lengths = np.diff(tokens.offsets)
            for is_widened, windows in _iter_item_windows(tokens, rule):
                row_indices = windows.pop("row")
                item_columns = {
                    name: batch[name].take(row_indices)
                    for name in ("item_id", "item_hash")
                }
                item_columns |= {
                    "item_tokens": lengths[row_indices],
                    "widened": np.full(len(row_indices), is_widened),
                }
                yield pa.record_batch(item_columns | windows)

    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "xxhash64(text) AS item_hash", TEXT_SQL
    )
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in _ITEM_COLUMNS),
            "widened BOOLEAN",
            _WINDOW_SCHEMA,
        ]
    )
    return items.mapInArrow(extract_windows, schema).withColumnsRenamed(
        {"place": "item_place", "slots": "item_slots"}
    )


def _document_windows(
    docs: DataFrame, item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``item_windows``.

    The top bits of a hash select a 64-bit word, and the next two 6-bit fields each select a bit in that word.
    """
    word_shift = 64 - _FILTER_BITS
    bit_shifts = (58 - _FILTER_BITS, 52 - _FILTER_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in bit_shifts
    )
    filter_words = item_windows.selectExpr(
        f"shiftrightunsigned(window, {word_shift}) AS word", f"{mask_sql} AS bits"
    )
    filter_words = aggregate(filter_words, ["word"], {"bits": "bit_or(bits)"}).toArrow()
    bitmap = np.zeros(1 << _FILTER_BITS, np.int64)
    bitmap[np.asarray(filter_words["word"])] = np.asarray(filter_words["bits"])
    bloom_filter = docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))
    distinct_widths = {
        row[0]
        for row in item_windows.selectExpr("if(widened, NULL, width)")
        .distinct()
        .collect()
    }
    fixed_widths = distinct_widths - {None}
    any_widened = None in distinct_widths

    def probe_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nonzero_words = bloom_filter.value != 0

        def probe_filter(hashes: np.ndarray) -> np.ndarray:
            hits = np.flatnonzero(nonzero_words[(hashes >> word_shift).view(np.int64)])
            for shift in bit_shifts:
                hits = hits[
                    bloom_filter.value[hashes[hits] >> word_shift]
                    >> (hashes[hits] >> shift & 63)
                    & 1
                    == 1
                ]
            return hits

        def extract_windows(tokens: templates.Tokens) -> Iterator[dict]:
            for width, is_template, hashes in tokens.windows(fixed_widths):
                starts = probe_filter(hashes)
                yield tokens.describe(starts, width, is_template, hashes[starts])
            if any_widened:
                starts, widths = tokens.widened(rule.window)
                hashes = batches.hash_spans(tokens.masked(), starts, widths)
                hits = probe_filter(hashes)
                yield tokens.describe(starts[hits], widths[hits], True, hashes[hits])

        for batch in batches.rebatch_by_text_bytes(input_batches):
            for windows in extract_windows(templates.tokenize(batch["text"])):
                row_indices = windows.pop("row")
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
                    | windows
                )

    return docs.selectExpr(*DOC_KEY_SQL, TEXT_SQL).mapInArrow(
        probe_batches, f"doc_key BIGINT, text_hash BIGINT, {_WINDOW_SCHEMA}"
    )
