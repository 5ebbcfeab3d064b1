"""Column naming conventions for feature tables."""

import re

FLAG_SUFFIX = "_was_null"

# Matches null flags, averages, rolling statistics and returns of returns. Window suffixes must include
# their number, so a series called "Copper_ma_blend" is not mistaken for a moving average.
_DERIVED_NAME_PATTERN = re.compile(
    rf"{FLAG_SUFFIX}$"
    r"|_(ma|rolling_std|rolling_var)_\d+d(_|$)"
    r"|_ewma_(alpha|span|hl)_\d"
    r"|_percent_return.*_log_return$"
    r"|_log_return.*_percent_return$"
)


def flag_name(column: str) -> str:
    """Return the name of the null flag column for ``column``."""
    return column + FLAG_SUFFIX


def is_base_name(name: str) -> bool:
    """Return whether the column is an input to further features: true for values and plain returns."""
    return _DERIVED_NAME_PATTERN.search(name) is None
