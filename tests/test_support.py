"""Tests that assert_same_table, which most tests rely on, detects differences between tables."""

import pyarrow as pa
import pytest

from tests.support import INF, NAN, assert_same_table


@pytest.mark.parametrize(
    ("left", "right"),
    [(None, NAN), (NAN, INF), (INF, -INF), (1.0, 1.00001), (0.0, None)],
)
def test_detects_value_mismatches(left, right):
    left, right = (
        pa.table({"key": [1], "x": pa.array([value], pa.float64())})
        for value in (left, right)
    )
    assert_same_table(left, left)
    with pytest.raises(AssertionError):
        assert_same_table(left, right)


@pytest.mark.parametrize(
    "other", [{"key": [1, 3]}, {"key": [1]}, {"id": [1, 2]}, {"key": ["1", "2"]}]
)
def test_detects_key_and_schema_mismatches(other):
    assert_same_table(pa.table({"key": [1, 2]}), pa.table({"key": [2, 1]}))
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"key": [1, 2]}), pa.table(other))
