"""Finds lines within a length-relative edit distance of an earlier line, using only Spark SQL.

A line that is allowed ``k`` edits is split into ``k + n`` segments and treated as a ring. In any match, ``n`` segments
are then intact with at most one edit in the next (Pigeonring; Qin and Xiao, 2018). Segments start at word boundaries,
so the other line needs only one probe per word, regardless of ``k``. Lines with too few words for that are split at
fixed intervals and probe every position. Neither case produces false negatives.

Lines with enough matching segments are grouped into buckets and compared within them. Candidate pairs are never
materialized, however many lines are similar, except that each line is paired with the first line of its buckets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import aggregate, assign
from quotemill.llm.batches import balanced_ranges
from quotemill.llm.edit_distance import (
    passes_count_filter,
    distance_upper_bound,
    bounded_distance,
    is_within_distance,
    letter_counts,
)
from quotemill.llm.sharing import Materializer
from quotemill.session import full_parallelism

# Wider segments are more selective, but fewer lines have enough of them.
_SEGMENT_CHARS = 13

# Length classes are joined in this many passes, so that only a subset of the join keys is on disk at a time.
_NUM_PASSES = 8

# Frequent pieces (substrings) are detected from a sample of about this many characters. They only affect performance.
_SAMPLE_CHARS = 20_000_000
_MAX_COMMON_PIECES = 100_000

# Use a shuffle hash join up to this many characters per task. Above that, use a sort-merge join, which can spill.
_TASK_CHARS = 16_000_000

# A bucket gets one slice per this many edit distance matrix cells, which is a second or two of work.
_SLICE_CELLS = 2_000_000_000

# The exact distance to a bucket's first line is only worth computing up to this multiple of the edit threshold,
# and when at least this many lines share that first line.
_MAX_SHIFT = 3
_HOT_BUCKET_LINES = 32

# At or above this edit threshold, an upper bound is much cheaper than the exact distance, so it is tried first.
_MANY_EDITS = 500

_PADDED_LINE_SQL = "concat(' ', line)"


def long_repeats(
    lines: DataFrame,
    percent: int,
    min_edits: int,
    lines_per_slice: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``place`` of each line that is a near duplicate of an earlier line.

    Two lines match if their edit distance is at most ``percent`` of the longer one's length. ``lines`` has a unique
    ``id``, ``place``, ``line`` and its length ``chars``. The caller must handle pairs whose edit threshold is below
    ``min_edits``. The result may contain duplicates.
    """
    width = min(
        _SEGMENT_CHARS, (100 - percent) * min_edits // (percent * (min_edits + 1))
    )
    lines = assign(
        lines, {"most_edits": f"int(chars * {percent}L div {100 - percent})"}
    )
    lines = lines.filter(f"most_edits >= {min_edits}")
    length_stats = {
        "chars": "sum(chars)",
        "shortest": "min(chars)",
        "longest": "max(chars)",
    }
    classes = sorted(
        aggregate(
            assign(lines, {"number": _length_class("chars")}), ["number"], length_stats
        ).collect()
    )
    if not classes:
        return lines.select("place")
    sizes = [length_class.chars for length_class in classes]
    sample_modulus = sum(sizes) // _SAMPLE_CHARS + 1
    common_pieces = materialize(
        _find_common_pieces(
            lines.filter(f"pmod(xxhash64(id), {sample_modulus}) = 0"), width
        )
    )
    bucket_dfs = []
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for start, stop in balanced_ranges(
        sizes, (sum(sizes) + len(sizes)) // min(_NUM_PASSES, sample_modulus) + 1
    ):
        low, high = classes[start], classes[stop - 1]
        min_chars = low.shortest * (100 - percent) // 100
        max_chars = high.longest * 100 // (100 - percent)
        candidates = lines.filter(f"chars BETWEEN {min_chars} AND {max_chars}")
        class_filter = f"class BETWEEN {low.number} AND {high.number}"
        method = (
            "shuffle_hash"
            if sum(sizes[start:stop]) <= num_partitions * _TASK_CHARS
            else "merge"
        )
        bucket_dfs.append(
            materialize(
                _assign_buckets(
                    *_build_segments_and_probes(
                        candidates, common_pieces, width, class_filter
                    ),
                    percent,
                    method,
                )
            )
        )
    return _verify_candidates(
        reduce(DataFrame.union, bucket_dfs),
        lines,
        percent,
        lines_per_slice,
        materialize,
    )


def _length_class(chars: str) -> str:
    return f"int(log(1.2, {chars}))"


def _edit_threshold(percent: int) -> str:
    return f"int(greatest(own.chars, other.chars) * {percent}L div 100)"


def _to_utf32(text: str) -> str:
    """Build SQL that encodes ``text`` as fixed-width UTF-32, so substrings can be located without a linear scan."""
    # If the result were nullable, Spark would encode every line again at the scan to filter out nulls.
    return f"coalesce(encode({text}, 'UTF-32'), X'')"


def _substring_utf32(offset: int, chars: int, text: str = "ring") -> str:
    return f"substr({text}, 4 * start + {4 * offset + 1}, {4 * chars})"


def _explode_piece_starts(lines: DataFrame, width: int) -> DataFrame:
    """Return one row per piece ``start`` offset in each ``ring``, which is the line followed by its own prefix."""
    rings = assign(
        lines,
        {
            "ring": _to_utf32(
                f"concat({_PADDED_LINE_SQL}, ' ', left(line, {width - 1}))"
            )
        },
    )
    return rings.selectExpr(
        "*", f"explode(sequence(0, int(length(ring) div 4) - {2 * width}, 1)) AS start"
    )


def _starts_with(char: str, text: str = "ring") -> str:
    return f"{_substring_utf32(0, 1, text)} = X'{ord(char):08X}'"


def _find_common_pieces(sample: DataFrame, width: int) -> DataFrame:
    pieces = (
        _explode_piece_starts(sample, width)
        .filter(_starts_with(" "))
        .selectExpr(f"xxhash64({_substring_utf32(0, width)}) AS piece")
    )
    piece_counts = aggregate(pieces, ["piece"], {"uses": "count(*)"}).filter("uses > 2")
    return piece_counts.orderBy(F.desc("uses")).limit(_MAX_COMMON_PIECES)


def _build_piece_keys(
    starts: DataFrame,
    common_pieces: DataFrame,
    width: int,
    shifts: list[int],
    **extra_columns: str,
) -> DataFrame:
    """Compute each piece's join ``key``, ``halves`` and ``span``, bit-packed because these rows dominate the shuffle.

    ``halves`` holds 16-bit hashes of the text after the piece: its first half, then its second at each of ``shifts``.
    A single edit leaves one of them intact. A common piece gets one key per hash to reduce skew. ``span`` holds the
    line length in the high 32 bits and the piece's start offset in the low 32 bits.
    """
    half_width = (width - 1) // 2
    offsets = [width, *(width + half_width + shift for shift in shifts)]
    hashes = [
        f"shiftleft(xxhash64({_substring_utf32(offset, half_width)}) & 65535, {16 * n})"
        for n, offset in enumerate(offsets)
    ]
    columns = {
        "id": "id",
        "halves": " | ".join(hashes),
        "span": "shiftleft(bigint(chars), 32) | start",
        **extra_columns,
    }
    # With nullable columns, Spark would infer different filters for each join, which would prevent shuffle reuse.
    non_null_exprs = (f"coalesce({sql}, 0) AS {name}" for name, sql in columns.items())
    pieces = starts.selectExpr(
        "class", f"xxhash64({_substring_utf32(0, width)}) AS piece", *non_null_exprs
    )
    key_suffixes = [
        "NULL",
        *(_extract_half_hash("halves", number) for number in range(len(offsets))),
    ]
    base_key, *refined_keys = (
        f"shiftrightunsigned(xxhash64(class, piece, {suffix}), 24)"
        for suffix in key_suffixes
    )
    keys = f"if(uses IS NULL, array({base_key}), array({', '.join(refined_keys)}))"
    return pieces.join(F.broadcast(common_pieces), "piece", "left").selectExpr(
        *columns, f"explode({keys}) AS key"
    )


def _extract_half_hash(halves: str, number: int) -> str:
    return f"(shiftright({halves}, {16 * number}) & 65535)"


def _piece_join_condition(percent: int) -> str:
    """Build the segment-to-probe join condition: same key, a matching half hash, and offsets within the edit threshold."""
    halves_match = " OR ".join(
        f"{_extract_half_hash('own.halves', n)} = {_extract_half_hash('other.halves', min(n, 1))}"
        for n in range(4)
    )
    shift = " - ".join(f"({side}.span & {2**32 - 1})" for side in ("own", "other"))
    own_length, other_length = (
        f"shiftright({side}.span, 32)" for side in ("own", "other")
    )
    return f"""own.key = other.key AND own.id != other.id AND ({halves_match})
        AND abs({shift}) + abs({own_length} - {other_length} - ({shift})) <= greatest({own_length}, {other_length}) * {percent} div 100"""


def _build_segments_and_probes(
    lines: DataFrame, common_pieces: DataFrame, width: int, class_filter: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_build_piece_keys`` rows for the segments and the probes in this pass's length classes.

    For any two lines, the longer one supplies the segments, unless only the shorter has enough words. Each segment
    records how many of its line's segments are ``needed`` for a match.
    """
    word_pattern = f"'(?s) .{{{width - 1}}}'"
    fixed_pattern = f"'(?s).{{{width}}}'"
    has_enough_words = f"regexp_count({_PADDED_LINE_SQL}, {word_pattern}) > most_edits"
    line_class = _length_class("chars")

    # Lines never contain a newline, so it is safe to use as the segment start marker.
    marker = rf"rpad('\n', {width}, '.')"
    word_marks, fixed_marks = (
        f"regexp_replace({_PADDED_LINE_SQL}, {pattern}, {marker})"
        for pattern in (word_pattern, fixed_pattern)
    )
    segments = assign(
        lines.selectExpr("*", f"explode(array({line_class})) AS class").filter(
            class_filter
        ),
        {"marks": word_marks},
    )
    segments = assign(
        segments,
        {"segments": r"octet_length(marks) - octet_length(replace(marks, '\n'))"},
    )
    # Without the explode, Spark would defer this expression until it is used and recompute it for every start offset.
    segments = assign(
        segments,
        {
            "marks": f"explode(array({_to_utf32(f'if(segments > most_edits, marks, {fixed_marks})')}))"
        },
    )
    required_matches = (
        f"if(segments > most_edits, segments, (chars + 1) div {width}) - most_edits"
    )
    segments = _build_piece_keys(
        _explode_piece_starts(segments, width).filter(_starts_with("\n", "marks")),
        common_pieces,
        width,
        [-1, 0, 1],
        needed=required_matches,
    )

    classes = f"sequence({_length_class('chars - most_edits')}, {_length_class('chars + most_edits')})"
    probes = lines.selectExpr("*", f"explode({classes}) AS class").filter(class_filter)
    probe_modes = f"if({has_enough_words}, if(class < {line_class}, array(), array(false)), array(class >= {line_class}))"
    probes = _explode_piece_starts(
        probes.selectExpr("*", f"explode({probe_modes}) AS everywhere"), width
    )
    return segments, _build_piece_keys(
        probes.filter(f"everywhere OR {_starts_with(' ')}"), common_pieces, width, [0]
    )


def _assign_buckets(
    segments: DataFrame, probes: DataFrame, percent: int, method: str
) -> DataFrame:
    """Return ``id`` and ``bucket`` rows such that matching lines share a bucket.

    In a large corpus most lines share some phrase with another, so lines that match at too few positions are pruned.
    The bucket id is the minimum line id for a key, so the many keys of a near-duplicate cluster map to a few buckets.
    """

    def semi_join(
        left: DataFrame, right: DataFrame, position_count: str = "other.places"
    ) -> DataFrame:
        return left.join(
            right.hint(method),
            F.expr(
                f"{_piece_join_condition(percent)} AND own.needed <= {position_count}"
            ),
            "left_semi",
        )

    own = segments.alias("own")
    # Use line length as an upper bound until positions are counted. Joins that read the same columns reuse a shuffle.
    matched_probes = _with_position_counts(
        semi_join(probes.alias("other"), own, "shiftright(other.span, 32)")
    ).alias("other")
    matched_segments = (
        _with_position_counts(semi_join(own, matched_probes))
        .filter("places >= needed")
        .alias("own")
    )
    line_keys = (
        semi_join(matched_probes, matched_segments)
        .select("key", "id")
        .distinct()
        .union(matched_segments.select("key", "id").distinct())
    )
    return line_keys.selectExpr(
        "id", "min(id) OVER (PARTITION BY key) AS bucket"
    ).distinct()


def _with_position_counts(pieces: DataFrame) -> DataFrame:
    """Add ``places``, the number of distinct piece positions in each piece's line."""
    value_columns = ", ".join(name for name in pieces.columns if name != "id")
    grouped = aggregate(
        pieces,
        ["id"],
        {
            "places": "size(collect_set(span))",
            "pieces": f"collect_list(struct({value_columns}))",
        },
    )
    return grouped.selectExpr("id", "places", "inline(pieces)")


def _verify_candidates(
    entries: DataFrame,
    lines: DataFrame,
    percent: int,
    lines_per_slice: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``place`` of each line that matches an earlier line in one of its buckets.

    Comparing against each bucket's first line resolves a tight cluster of duplicates in linear time. The remaining
    lines scan their buckets until they find a match, pruning candidates by the triangle inequality on their distances
    to the first line.
    """
    num_tasks = full_parallelism(lines.sparkSession)
    line_buckets = aggregate(
        entries, ["id"], {"buckets": "sort_array(collect_set(bucket))"}
    )
    candidates = materialize(
        assign(lines.drop("most_edits").join(line_buckets, "id"), letter_counts("line"))
    )
    # Force a sort-merge join: near duplicates compress so well that their files would look small enough to broadcast.
    texts = candidates.drop("buckets").hint("merge")
    members = candidates.selectExpr(
        "id", "place", "chars", "buckets", "posexplode(buckets) AS (rank, bucket)"
    )
    first_lines = materialize(
        aggregate(
            members,
            ["bucket"],
            {"first": "min(struct(place, id)).id", "lines": "count(*)"},
        )
    )
    members = members.selectExpr(
        "id", "chars", "bucket", "slice(buckets, 1, rank) AS earlier_buckets"
    )
    members = members.join(first_lines, "bucket").filter("id != first")
    comparisons = materialize(
        _compare_to_first_lines(members, texts, percent, num_tasks)
    )

    members = members.filter("lines > 2").join(
        comparisons.drop("place", "is_near"), ["id", "first"], "left"
    )
    duplicates = comparisons.filter("is_near").select("id", "place").distinct()
    members = materialize(
        members.join(duplicates.selectExpr("id", "true AS settled"), "id", "left")
    )
    members = texts.join(
        members.drop("chars").join(
            _slices(members, lines_per_slice, num_tasks), "bucket"
        ),
        "id",
    )
    own = assign(
        members.filter("settled IS NULL"), {"slice": "pmod(xxhash64(id), slices)"}
    )
    other = assign(members, {"slice": "explode(sequence(0L, slices - 1))"})
    own, other = (
        side.repartition(num_tasks, "bucket", "slice") for side in (own, other)
    )
    max_edits = _edit_threshold(percent)
    join_condition = f"""own.bucket = other.bucket AND own.slice = other.slice
        AND if(greatest(own.at_least - other.at_most, other.at_least - own.at_most, 0) <= {max_edits}
            AND {passes_count_filter("own", "other", max_edits)} AND other.place < own.place
            AND NOT arrays_overlap(own.earlier_buckets, other.earlier_buckets),
            {is_within_distance("own.line", "other.line", max_edits)}, false)"""
    remaining_duplicates = own.alias("own").join(
        other.hint("merge").alias("other"), F.expr(join_condition), "left_semi"
    )
    return duplicates.select("place").union(
        materialize(remaining_duplicates.select("place"))
    )


def _compare_to_first_lines(
    members: DataFrame, texts: DataFrame, percent: int, num_tasks: int
) -> DataFrame:
    """Compare each line to the ``first`` line of each of its buckets.

    Returns ``is_near`` and the distance bounds ``at_least`` and ``at_most``. Pairs ruled out by the character count
    filter are omitted.
    """
    own = texts.join(members.select("id", "first").distinct(), "id").alias("own")
    max_edits = _edit_threshold(percent)
    join_condition = f"own.first = other.id AND {passes_count_filter('own', 'other', f'({_MAX_SHIFT} * {max_edits})')}"
    pairs = own.join(texts.alias("other"), F.expr(join_condition)).selectExpr(
        *(f"own.{name}" for name in ("id", "first", "place", "line")),
        "other.line AS first_line",
        f"{max_edits} AS edits",
        f"{passes_count_filter('own', 'other', max_edits)} AS hopeful",
        "count(*) OVER (PARTITION BY own.first) AS crowd",
    )
    needs_upper_bound = f"crowd >= {_HOT_BUCKET_LINES} OR edits >= {_MANY_EDITS}"
    needs_exact_distance = f"crowd >= {_HOT_BUCKET_LINES} AND NOT is_near AND at_most <= {_MAX_SHIFT} * edits"
    steps = {
        "at_most": f"if({needs_upper_bound}, {distance_upper_bound('line', 'first_line', 'edits')}, NULL)",
        "is_near": f"if(at_most <= edits, true, if(hopeful, {is_within_distance('line', 'first_line', 'edits')}, false))",
        "at_least": f"if({needs_exact_distance}, {bounded_distance('line', 'first_line', 'at_most')}, 0)",
    }
    pairs = pairs.filter(f"hopeful OR crowd >= {_HOT_BUCKET_LINES}").repartition(
        num_tasks, "id"
    )
    for name, sql in steps.items():
        pairs = assign(pairs, {name: sql})
    return pairs.select("id", "first", "place", *steps)


def _slices(members: DataFrame, lines_per_slice: int, num_tasks: int) -> DataFrame:
    """Compute the number of ``slices`` (salt values) per bucket from the count and cost of its unresolved lines."""
    slices_by_cost = f"ceil(sum(lines * pow(chars, 2)) / {_SLICE_CELLS})"
    slices = f"least(greatest(ceil(count(*) / {lines_per_slice}), {slices_by_cost}), count(*), {num_tasks})"
    return aggregate(members.filter("settled IS NULL"), ["bucket"], {"slices": slices})
