"""SQL expressions with IEEE 754 semantics.

Null means missing, while NaN and the infinities are values. Spark raises or returns null where IEEE
arithmetic returns NaN or infinity, which would make an invalid quote look like missing data.
"""


def is_finite(x: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs({x}) < double('inf'))"


def finite_or_null(x: str) -> str:
    """Return ``x`` if it is finite, otherwise null."""
    return f"if({is_finite(x)}, {x}, NULL)"


def divide(x: str, y: str) -> str:
    """Return ``x / y``, where 5/0 is infinite and 0/0 is NaN."""
    return f"if({y} = 0, {x} * pow({y}, -1), {x} / {y})"


def ln(x: str) -> str:
    """Return the natural logarithm, with negative infinity for zero and NaN for negative input."""
    return f"CASE WHEN {x} = 0 THEN double('-inf') WHEN {x} < 0 THEN double('nan') ELSE ln({x}) END"
