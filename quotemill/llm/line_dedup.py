"""Removes exact and near-duplicate lines across a corpus. This module uses only Spark SQL.

1. Deduplicate identical lines in a single aggregation, keeping the first occurrence.
2. Split the distinct lines into segments and match them by hash, without shuffling any text.
3. Fetch the text of the candidates only, and check each for an earlier line within the edit distance threshold.
4. Rebuild each document from its retained line numbers.

Steps 2 and 3 are implemented here for short lines, which have a fixed threshold, and in ``long_lines`` for lines
whose threshold grows with length.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import aggregate, assign, quote
from quotemill.llm.corpus import DOC_KEY_COLUMNS, DOC_KEY_SQL, with_doc_key
from quotemill.llm.edit_distance import (
    MAX_BAND_EDITS,
    banded_distance,
    letter_class_keys,
    passes_parity_filter,
    parity_signature,
    segment_width,
    substring_keys,
)
from quotemill.llm.long_lines import long_repeats
from quotemill.llm.sharing import Materializer, materialize, workspace
from quotemill.session import full_parallelism

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
_WHITESPACE_CHARS = (" ", r"\t", r"\r", r"\u000B", r"\u000C")

# The distinct lines are scanned repeatedly, filtered by length. Small Parquet pages let those scans skip more data.
_LINE_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "1000"}


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    bucket_size: int = 256,
    edit_percent: int = 5,
) -> DataFrame:
    """Remove from ``text`` every line that is an exact or near duplicate of an earlier line in the corpus.

    Two lines are near duplicates if their edit distance is at most ``edit_percent`` percent of the longer line's
    length or ``max_edits``, whichever is greater.

    Lines are ordered by document id and then by line number, and are trimmed before comparison. The earlier line
    may itself be removed. Lines shorter than ``min_chars`` only match exactly, and blank lines are preserved.
    Adds ``n_lines`` (non-blank lines) and the removal counts ``n_exact_repeats`` and ``n_near_repeats``.

    All rows and other columns are preserved. A text with all its lines removed becomes empty, and a null or blank
    text is unchanged. Rows with the same id and text are treated as one document, and null ids sort last.

    ``bucket_size`` only affects performance: buckets with more lines than this are split.
    """
    if not 0 <= max_edits <= MAX_BAND_EDITS or min_chars <= max_edits:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_BAND_EDITS}, and less than min_chars"
        )
    if not isinstance(edit_percent, int) or not 0 <= edit_percent <= 30:
        raise ValueError("edit_percent must be a whole number from 0 to 30")
    with workspace(docs.sparkSession) as persist:
        distinct_lines = persist(_first_occurrences(docs), **_LINE_WRITE_OPTIONS)
        lines = distinct_lines.filter(f"chars >= {min_chars}")
        short_lines = persist(
            _with_index_keys(
                lines.filter(f"chars * {edit_percent}L div 100 <= {max_edits}"),
                max_edits,
            )
        )
        candidates = persist(
            _find_index_hits(short_lines, max_edits, persist).join(
                short_lines.select("place", "line"), "place"
            )
        )
        near_dups = _find_near_duplicates(candidates, max_edits, bucket_size, persist)
        if edit_percent:
            near_dups = near_dups.union(
                long_repeats(lines, edit_percent, max_edits + 1, bucket_size, persist)
            )
        flags = distinct_lines.selectExpr("place.*", "false AS near").union(
            near_dups.selectExpr("place.*", "true")
        )
        aggs = {
            "firsts": "collect_list(if(near, NULL, line_no))",
            "near": "collect_set(if(near, line_no, NULL))",
        }
        return _rebuild_documents(
            docs,
            materialize(aggregate(flags, DOC_KEY_COLUMNS, aggs), "surviving-lines"),
        )


def _trim_whitespace(line: str) -> str:
    """Build SQL that trims a line. Spark scans the whole string to right-trim, so do that only when needed."""
    whitespace = "".join(_WHITESPACE_CHARS)
    has_trailing = " OR ".join(
        f"endswith({line}, '{char}')" for char in _WHITESPACE_CHARS
    )
    return f"if({has_trailing}, btrim({line}, '{whitespace}'), trim(LEADING '{whitespace}' FROM {line}))"


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its length (``chars``), first position (``place``) and a unique ``id``.

    Lines are deduplicated by a 128-bit hash.
    """
    lines = docs.selectExpr(*DOC_KEY_SQL, "text").selectExpr(
        *DOC_KEY_COLUMNS, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    lines = assign(
        assign(lines, {"line": _trim_whitespace("line")}).filter("line != ''"),
        {"chars": "length(line)"},
    )
    entry = (
        f"struct(struct({', '.join(_POSITION_COLUMNS)}) AS place, chars, line) AS entry"
    )
    hashed = lines.selectExpr(
        "xxhash64(line) AS high", "xxhash64(chars, line) AS low", entry
    )
    distinct_lines = aggregate(hashed, ["high", "low"], {"entry": "min(entry)"})
    # Sort by length so that scans filtering on length can skip Parquet pages.
    distinct_lines = distinct_lines.select("entry.*").sortWithinPartitions("chars")
    return distinct_lines.selectExpr("monotonically_increasing_id() AS id", "*")


def _with_index_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the position, text and index ``keys`` of each line."""
    deltas = {"own": 0, "narrower": -max_edits, "wider": max_edits}
    lines = assign(
        lines,
        {
            name: segment_width(f"chars + {delta}", max_edits)
            for name, delta in deltas.items()
        },
    )
    base_keys, narrower_keys, wider_keys = (
        substring_keys("line", "chars", width, max_edits) for width in deltas
    )
    keys = f"concat({base_keys}, if(narrower = own, array(), {narrower_keys}), if(wider = own, array(), {wider_keys}))"
    return lines.selectExpr("place", "line", f"array_distinct({keys}) AS keys")


def _find_index_hits(
    lines: DataFrame, max_edits: int, persist: Materializer
) -> DataFrame:
    """Return each candidate line's ``hits``: its keys that one line indexes as a segment and another line probes."""
    keys = lines.selectExpr("place", "posexplode(keys) AS (key_no, key)")
    keys = keys.selectExpr("place", "key", f"key_no <= {max_edits} AS indexed")
    key_counts = aggregate(
        keys, ["key"], {"sharing": "count(*)", "is_segment": "max(indexed)"}
    )
    shared_keys = persist(
        key_counts.filter("sharing > 1 AND is_segment").drop("is_segment")
    )
    return aggregate(
        keys.join(shared_keys, "key"),
        ["place"],
        {"hits": "collect_list(struct(key, indexed, sharing))"},
    )


def _assign_buckets(
    candidates: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return one row per line and ``bucket``. Hot segment keys, such as boilerplate, are split by letter class."""
    is_hot_key = f"hit.sharing > {bucket_size}"
    classes = f"if(exists(hits, hit -> {is_hot_key}), {letter_class_keys('letters', max_edits)}, array()) AS classes"
    lines = candidates.selectExpr("place", "hits", "split(line, '') AS letters")
    lines = assign(lines.selectExpr("*", classes), parity_signature("letters")).drop(
        "letters"
    )
    buckets = f"if({is_hot_key}, transform(classes, class -> xxhash64(hit.key, class)), array(hit.key))"
    hits = lines.selectExpr("*", "explode_outer(hits) AS hit")
    hits = hits.selectExpr("*", f"posexplode({buckets}) AS (rank, bucket)")
    derived_columns = {
        "indexed": "hit.indexed",
        "earlier_classes": "slice(classes, 1, rank)",
    }
    return assign(hits, derived_columns).drop("hits", "hit", "classes", "rank")


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, bucket_size: int, persist: Materializer
) -> DataFrame:
    """Return the positions of lines that are near duplicates of an earlier line.

    A semi-join stops at each line's first match and avoids emitting pairs. Buckets that are still large are split
    into a square grid of tiles, capped at enough to occupy every task. Lines that match on several letter classes
    are verified only in the bucket of the first one.
    """
    entries = persist(_assign_buckets(candidates, max_edits, bucket_size))
    max_grid_size = 2 * math.isqrt(full_parallelism(entries.sparkSession))
    counts = aggregate(entries, ["bucket"], {"lines": "count(*)"}).filter("lines > 1")
    grid_sizes = persist(
        counts.selectExpr(
            "bucket", f"least(ceil(lines / {bucket_size}), {max_grid_size}) AS side"
        )
    )
    entries = persist(
        entries.join(grid_sizes, "bucket").join(candidates.drop("hits"), "place")
    )
    salt = "pmod(xxhash64(place), side)"
    all_salts = "explode(sequence(0L, side - 1))"
    probes = entries.selectExpr("*", f"{salt} AS across", f"{all_salts} AS down").alias(
        "probe"
    )
    index = (
        entries.filter("indexed")
        .selectExpr("*", f"{all_salts} AS across", f"{salt} AS down")
        .alias("index")
    )
    join_condition = f"""probe.bucket = index.bucket AND probe.across = index.across AND probe.down = index.down
        AND if({passes_parity_filter("probe", "index", max_edits)} AND index.place < probe.place
            AND NOT arrays_overlap(probe.earlier_classes, index.earlier_classes),
            {banded_distance("index.line", "probe.line", max_edits)}, NULL) <= {max_edits}"""
    # Force a sort-merge join: near duplicates compress so well that their files look small enough to broadcast.
    return probes.join(index.hint("merge"), F.expr(join_condition), "left_semi").select(
        "place"
    )


def _rebuild_documents(docs: DataFrame, marks: DataFrame) -> DataFrame:
    derived_columns = {
        "firsts": "coalesce(firsts, array())",
        "near": "coalesce(near, array())",
        "lines": r"split(coalesce(row.text, ''), '\n')",
        "blanks": f"array_compact(transform(lines, (line, line_no) -> if({_trim_whitespace('line')} = '', line_no, NULL)))",
        "survivors": "array_except(firsts, near)",
        "n_lines": "size(lines) - size(blanks)",
        "n_exact_repeats": "n_lines - size(firsts)",
        "n_near_repeats": "size(near)",
        "text": r"""CASE size(survivors) WHEN n_lines THEN row.text WHEN 0 THEN ''
            ELSE concat_ws('\n', transform(sort_array(concat(survivors, blanks)), line_no -> lines[line_no])) END""",
    }
    rebuilt = with_doc_key(docs).join(marks, DOC_KEY_COLUMNS, "left")
    for name, sql in derived_columns.items():
        rebuilt = assign(rebuilt, {name: sql})
    metric_cols = ["n_lines", "n_exact_repeats", "n_near_repeats"]
    input_cols = [name for name in docs.columns if name.lower() not in metric_cols]
    return rebuilt.selectExpr(
        *(
            "text" if name.lower() == "text" else f"row.{quote(name)}"
            for name in input_cols
        ),
        *metric_cols,
    )
