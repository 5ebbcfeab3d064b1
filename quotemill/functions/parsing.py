"""SQL expressions that parse CSV exports into cells, dates and numbers. Malformed input returns null."""

from quotemill.functions.sql import literal

# Multiplier for each magnitude suffix.
MAGNITUDES = {"K": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}

# Formats used in exports: a month/day/year date, the number before a magnitude suffix,
# a plain decimal number or infinity, and NaN.
_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_LEADING_NUMBER_PATTERN = r"-?[0-9]*[.]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?+(?:(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
_NAN_PATTERN = r"[+-]?(?i:nan)"

# One CSV cell and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_CELL_PATTERN = literal(r'("(?:[^"]++|"")*+"|[^,]*+),')


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"{text} RLIKE {anchored_pattern}"


def parse_date(text: str) -> str:
    """Parse a strict month/day/year date, with 1-2, 1-2 and 4 digits."""
    year_first = f"concat(right({text}, 4), '-', replace(substring_index({text}, '/', 2), '/', '-'))"
    return f"if({_matches(text, _DATE_PATTERN)}, try_cast({year_first} AS DATE), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a plain number; a cast alone would also accept padding, ``7d`` and hexadecimal."""
    return (
        f"CASE WHEN {_matches(text, _DECIMAL_PATTERN)} THEN try_cast({text} AS DOUBLE) "
        f"WHEN {_matches(text, _NAN_PATTERN)} THEN double('nan') END"
    )


def strip_number_formatting(text: str) -> str:
    """Remove commas and percent signs from a numeric cell without rescaling it."""
    return f"replace(replace(string({text}), ','), '%')"


def parse_number(stripped: str) -> str:
    """Parse the result of ``strip_number_formatting``: a number with an optional magnitude suffix."""
    leading_number = f"try_cast(regexp_substr({stripped}, {literal('^' + _LEADING_NUMBER_PATTERN)}) AS DOUBLE)"
    multiplier_cases = " ".join(
        f"WHEN endswith({stripped}, '{suffix}') THEN {literal(factor)}"
        for suffix, factor in MAGNITUDES.items()
    )
    return f"coalesce(CASE {multiplier_cases} END * {leading_number}, {parse_decimal(stripped)})"


def is_number(stripped: str) -> str:
    """Check whether ``parse_number`` would return a non-null value, at a third of the cost."""
    return _matches(
        stripped,
        f"{_DECIMAL_PATTERN}|{_LEADING_NUMBER_PATTERN}(?s:.*)[{''.join(MAGNITUDES)}]|{_NAN_PATTERN}",
    )


def split_cells(line: str) -> str:
    """Split a CSV line into an array of cells, preserving quotes."""
    return f"regexp_extract_all(concat({line}, ','), {_CELL_PATTERN}, 1)"


def unquote_cell(cell: str) -> str:
    """Unquote a cell from ``split_cells``, returning null if it is empty."""
    return (
        f"""CASE WHEN {cell} IN ('', '""') THEN NULL """
        f"""WHEN {cell} LIKE '"%"' THEN replace(substr({cell}, 2, length({cell}) - 2), '""', '"') """
        f"ELSE {cell} END"
    )


def header_line(text: str) -> str:
    """Extract the first line of a file, removing any byte-order mark."""
    return rf"regexp_replace(substring_index({text}, '\n', 1), '\\A\\uFEFF|\\r\\z', '')"


def header_names(line: str) -> str:
    """Parse a header line into an array of column names."""
    return f"transform({split_cells(line)}, cell -> {unquote_cell('cell')})"


def data_lines(text: str) -> str:
    """Return an array of a file's non-empty lines, skipping the header."""
    body = rf"substr(concat({text}, '\n'), instr(concat({text}, '\n'), '\n'))"
    return rf"array_remove(split(replace({body}, '\r\n', '\n'), '\n'), '')"
