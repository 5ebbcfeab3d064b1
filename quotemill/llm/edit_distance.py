"""Spark SQL expression builders for finding and verifying string pairs within a small edit distance."""

# The band of the bit-vector algorithm must fit in one 64-bit word.
MAX_BAND_EDITS = 30

# At this length and above, the banded check is cheap relative to a search with the full threshold.
_LONG_STRING_CHARS = 10_000

# Below this many bytes, trimming the common prefix and suffix costs more than it saves.
_MIN_TRIM_CHARS = 1000

# Length of the anchors used to align two strings, and the minimum spacing between anchors.
_ANCHOR_CHARS = 12
_CHUNK_CHARS = 40

_FREQUENT_LETTERS = " etaoinsrhldcum."


def segment_width(length: str, max_edits: int) -> str:
    """Return SQL for the width of a string's ``max_edits + 1`` segments.

    The width is rounded down to three significant bits, so strings of similar length usually share one index.
    """
    exact_width = f"int(greatest(({length}) div {max_edits + 1}, 1))"
    dropped_bits = f"greatest(int(log2({exact_width})) - 2, 0)"
    return f"shiftleft(shiftright({exact_width}, {dropped_bits}), {dropped_bits})"


def substring_keys(text: str, length: str, width: str, max_edits: int) -> str:
    """Return a SQL array of index keys for one segment width: the string's own segments, then the shifted probes.

    If two strings are within ``max_edits``, some segment ``i`` of one appears unchanged in the other, with at most
    ``i`` edits before it and ``max_edits - i`` after it (Pass-Join; Li, Deng, Wang and Feng, 2011). Positioning each
    segment relative to the nearer end of the string therefore leaves very few offsets to probe.
    """
    keys = []
    for segment in range(max_edits + 1):
        segments_after = max_edits - segment
        start = (
            f"{segment} * {width}"
            if segment <= segments_after
            else f"{length} - {segments_after + 1} * {width}"
        )
        for shift in range(
            -min(segment, segments_after), min(segment, segments_after) + 1
        ):
            keys.append(
                (
                    abs(shift),
                    f"xxhash64({width}, {segment}, substr({text}, {start} + {shift + 1}, {width}))",
                )
            )
    return f"array({', '.join(key for _, key in sorted(keys))})"


def parity_signature(chars: str) -> dict[str, str]:
    """Return column expressions for a string's length and the parity bitmaps of its character and bigram counts."""
    bigrams = (
        f"zip_with({chars}, slice({chars}, 2, size({chars})), (a, b) -> hash(a, b))"
    )
    return {
        "chars": f"size({chars})",
        "odd_letters": f"aggregate({chars}, 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter) & 63))",
        "odd_pairs": f"aggregate({bigrams}, 0L, (bits, pair) -> bits ^ shiftleft(1L, pair & 63))",
    }


def passes_parity_filter(left: str, right: str, max_edits: int) -> str:
    """Return a cheap SQL prefilter on the ``parity_signature`` columns of two tables.

    A substitution flips at most two character bits and four bigram bits. Other edits flip at most one and three.
    """
    length_diff = f"abs({left}.chars - {right}.chars)"
    limits = {"odd_pairs": 4 * max_edits, "odd_letters": 2 * max_edits}
    checks = (
        f"bit_count({left}.{name} ^ {right}.{name}) + {length_diff} <= {limit}"
        for name, limit in limits.items()
    )
    return " AND ".join([*checks, f"{length_diff} <= {max_edits}"])


def letter_counts(text: str) -> dict[str, str]:
    """Return column expressions that count each of ``_FREQUENT_LETTERS`` in a string."""
    return {
        f"count_{index}": f"octet_length({text}) - octet_length(replace({text}, '{letter}'))"
        for index, letter in enumerate(_FREQUENT_LETTERS)
    }


def passes_count_filter(left: str, right: str, max_edits: str) -> str:
    """Return a cheap SQL prefilter on the ``letter_counts`` columns of two tables.

    An edit changes at most two counts, or one count and ``chars``.
    """
    length_diff = f"abs({left}.chars - {right}.chars)"
    count_diff = " + ".join(
        f"abs({left}.{name} - {right}.{name})" for name in letter_counts("line")
    )
    return f"{length_diff} <= {max_edits} AND {count_diff} + {length_diff} <= 2 * {max_edits}"


def letter_class_keys(chars: str, max_edits: int) -> str:
    """Return a SQL array with a hash of the string's subsequence for each of ``2 * max_edits + 1`` character classes.

    An edit affects at most two classes, so strings within ``max_edits`` share at least one key.
    """
    num_classes = 2 * max_edits + 1
    subsequence = f"concat_ws('', filter({chars}, letter -> ascii(letter) % {num_classes} = class))"
    return f"transform(sequence(0, {num_classes - 1}), class -> xxhash64(class, {subsequence}))"


def banded_distance(left: str, right: str, max_edits: int) -> str:
    """Return SQL for the edit distance of two non-empty strings whose lengths differ by at most ``max_edits``.

    The result is exact up to ``max_edits``. For larger distances it is only guaranteed to exceed ``max_edits``.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003). Two words store the positive and negative
    vertical deltas in the band's column of the distance matrix, and each character updates them with a few bit
    operations. The common prefix and suffix are trimmed first, which does not change the distance.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    match_mask = " | ".join(
        f"if(get(pair.rows, place + {bit - max_edits}) = pair.columns[place], {1 << bit}L, 0L)"
        for bit in range(2 * max_edits + 1)
    )
    diagonal_zero = f"((((equal & state.rises) + state.rises) ^ state.rises) | equal | state.falls) & {band_mask}L"
    horizontal_positive = "(state.falls | ~(level | state.rises))"
    next_state = f"""named_struct(
        'rises', ((state.rises & level) | ~(shiftright(level, 1) | {horizontal_positive})) & {band_mask}L,
        'falls', shiftright(level, 1) & {horizontal_positive},
        'distance', state.distance + 1 - bit_get(level, {max_edits} + size(pair.rows) - size(pair.columns)))"""
    step = _let("equal", match_mask, _let("level", diagonal_zero, next_state))
    distance = f"""aggregate(
        sequence(0, size(pair.columns) - 1),
        named_struct(
            'rises', {band_mask - upper_mask}L, 'falls', {upper_mask}L, 'distance', abs(size(pair.rows) - size(pair.columns))),
        (state, place) -> if(state.distance > {max_edits}, state, {step})).distance"""
    pair = "named_struct('rows', split(rest.one, ''), 'columns', split(rest.two, ''))"
    return _let("rest", _trim_common_affixes(left, right), _let("pair", pair, distance))


def is_within_distance(left: str, right: str, max_edits: str) -> str:
    """Return a SQL predicate for whether two non-empty strings are within ``max_edits`` of each other.

    ``max_edits`` is a SQL expression whose value may exceed ``MAX_BAND_EDITS``.
    """
    banded_check = f"{banded_distance('cut.one', 'cut.two', MAX_BAND_EDITS)} <= least({max_edits}, {MAX_BAND_EDITS})"
    use_banded = f"length(cut.one) >= {_LONG_STRING_CHARS} AND abs(length(cut.one) - length(cut.two)) <= {MAX_BAND_EDITS}"
    # Dropping equal-length suffixes never increases the distance, so comparing prefixes rejects unrelated strings early.
    suffix_length = (
        f"greatest(least(length(cut.one), length(cut.two)) - 2 * {max_edits}, 0)"
    )
    prefixes = ", ".join(
        f"left({side}, length({side}) - tail)" for side in ("cut.one", "cut.two")
    )
    prefix_check = _let(
        "tail", suffix_length, f"levenshtein({prefixes}, {max_edits}) >= 0"
    )
    full_check = f"{bounded_distance('cut.one', 'cut.two', max_edits)} IS NOT NULL"
    untrimmed = f"named_struct('one', {left}, 'two', {right})"
    pair = f"if(octet_length({left}) < {_MIN_TRIM_CHARS}, {untrimmed}, {_trim_common_affixes(left, right)})"
    return _let(
        "cut",
        pair,
        f"if({use_banded}, {banded_check}, false) OR if({prefix_check}, {full_check}, false)",
    )


def bounded_distance(left: str, right: str, max_edits: str) -> str:
    """Return SQL for the edit distance of two strings, or null if it exceeds ``max_edits``.

    For each edit count, a frontier tracks the furthest position reached on each diagonal of the distance matrix
    (Ukkonen, 1985). Diagonals too far from the final cell are pruned, and matching runs are skipped by binary search.
    The running time is quadratic in the distance, whereas Spark's ``levenshtein`` is quadratic in the string length.
    """

    def matches_at(position: str, size: str | int) -> str:
        return (
            f"substr(one, {position}, {size}) = substr(two, {position} + shift, {size})"
        )

    # Positions and shifts are UTF-32 byte offsets (four per character), so a substring can be located without a scan.
    max_power_cases = " ".join(
        f"WHEN NOT {matches_at('start', 4 << power)} THEN {power - 1}"
        for power in (2, *range(4, 20, 3))
    )
    powers = f"sequence(CASE {max_power_cases} ELSE int(log2(length(one) + 4)) - 2 END, 0, -1)"
    bisect_step = f"if({matches_at('reached', 'shiftleft(4, power)')}, reached + shiftleft(4, power), reached)"
    match_end = f"""CASE WHEN NOT {matches_at("start", 4)} THEN start WHEN NOT {matches_at("start", 8)} THEN start + 4
        ELSE aggregate({powers}, start, (reached, power) -> {bisect_step}) END"""
    match_start = (
        "greatest(get(ends, n - 1), greatest(get(ends, n), get(ends, n + 1)) + 4)"
    )
    next_frontier = f"""named_struct('spent', spent, 'low', low, 'ends', zip_with(
        transform(sequence(low - front.low, high - front.low), n -> {match_start}),
        sequence(4 * low, 4 * high, 4), (start, shift) -> {match_end}))"""
    min_diagonal = "greatest(-spent, goal - allowed + spent)"
    max_diagonal = "least(spent, goal + allowed - spent)"
    step = _let(
        "ends",
        "front.ends",
        _let("low", min_diagonal, _let("high", max_diagonal, next_frontier)),
    )
    reached_end = "get(front.ends, goal - front.low) > length(one)"
    # The first step costs no edit, so it starts one character before the beginning of the strings.
    distance = f"""aggregate(
        sequence(0, allowed), named_struct('spent', 0, 'low', 0, 'ends', array(-3)),
        (front, spent) -> if({reached_end}, front, {step}), front -> if({reached_end}, front.spent, NULL))"""
    search = _let(
        "goal",
        "int((length(two) - length(one)) div 4)",
        f"if(abs(goal) <= allowed, {distance}, NULL)",
    )
    left_bytes, right_bytes = (f"encode({side}, 'UTF-32')" for side in (left, right))
    return _let(
        "allowed", max_edits, _let("one", left_bytes, _let("two", right_bytes, search))
    )


def distance_upper_bound(left: str, right: str, max_shift: str) -> str:
    """Return SQL for an upper bound on the edit distance of two non-empty strings, usually exact for near-duplicates.

    The strings are split at shared anchors at most ``max_shift`` positions apart, and only the chunks between anchors
    are compared. Spark's ``levenshtein`` is quadratic in the string length, even with a threshold.
    """

    def edits_up_to(left_end: str, right_end: str) -> str:
        max_len = f"greatest({left_end} - done.one, {right_end} - done.two)"
        chunks = f"""named_struct(
            'one', substr({left}, done.one + 1, {left_end} - done.one),
            'two', substr({right}, done.two + 1, {right_end} - done.two))"""
        # levenshtein returns -1 above the threshold, which pmod maps to the length of the longer chunk.
        distance = f"pmod(levenshtein(part.one, part.two, least({max_shift}, {max_len})), {max_len} + 1)"
        edits = f"if(part.one = part.two, 0, if({max_len} > greatest(5 * stretch, 2 * {max_shift}), {max_len}, {distance}))"
        return f"done.edits + {_let('part', chunks, edits)}"

    expected_pos = "(done.two + cut - done.one)"
    radius = f"least({max_shift}, cut - done.one)"
    search_start = f"({expected_pos} - {radius})"
    match_index = f"""if(substr({right}, {expected_pos} + 1, {_ANCHOR_CHARS}) = anchor, {radius} + 1,
        instr(substr({right}, {search_start} + 1, 2 * {radius} + {_ANCHOR_CHARS}), anchor))"""
    match_pos = f"({search_start} + found - 1)"
    next_state = f"if(found = 0, done, named_struct('one', cut, 'two', {match_pos}, 'edits', {edits_up_to('cut', match_pos)}))"
    step = _let(
        "found",
        _let("anchor", f"substr({left}, cut + 1, {_ANCHOR_CHARS})", match_index),
        next_state,
    )
    upper_bound = f"""aggregate(
        sequence(0, length({left}) - 1, stretch), named_struct('one', 0, 'two', 0, 'edits', 0),
        (done, cut) -> {step}, done -> {edits_up_to(f"length({left})", f"length({right})")})"""
    return _let(
        "stretch", f"greatest(int(sqrt(length({left}))), {_CHUNK_CHARS})", upper_bound
    )


def _trim_common_affixes(left: str, right: str) -> str:
    """Return a SQL struct of both strings, ``one`` and ``two``, without their common prefix and suffix.

    Each string keeps at least one character.
    """
    max_trim = f"least(length({left}), length({right})) - 1"
    prefix_len = _bisect_max_length(
        max_trim, f"startswith({left}, left({right}, tried))"
    )
    suffix_len = _bisect_max_length(
        f"{max_trim} - head", f"endswith({left}, right({right}, tried))"
    )
    left_trimmed, right_trimmed = (
        f"substr({side}, head + 1, length({side}) - head - tail)"
        for side in (left, right)
    )
    return _let(
        "head",
        prefix_len,
        _let(
            "tail",
            suffix_len,
            f"named_struct('one', {left_trimmed}, 'two', {right_trimmed})",
        ),
    )


def _bisect_max_length(limit: str, predicate: str) -> str:
    """Return a SQL binary search for the largest length ``tried``, up to ``limit``, that satisfies ``predicate``."""
    step = _let(
        "tried",
        "found + shiftleft(1, power)",
        f"if(tried <= most AND {predicate}, tried, found)",
    )
    return _let(
        "most",
        limit,
        f"aggregate(sequence(int(log2(most + 1)), 0), 0, (found, power) -> {step})",
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
