"""Range partitioning on a key column, with each range stored in its own directory.

A value is a range boundary if its hash is below a threshold. This needs no sorting or statistics, works for keys of
any type and density, and lets a growing table add ranges only where new keys are inserted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import isqrt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MIN_RANGE_VALUES = 1000


def values_per_range(range_count: int, new_row_count: int) -> int:
    """Return the target number of key values per range.

    Range size and count both grow with the square root of the table size: a trillion rows give about 30,000 ranges.
    """
    return max(
        MIN_RANGE_VALUES * max(range_count, 1), isqrt(MIN_RANGE_VALUES * new_row_count)
    )


def is_range_boundary(key: str, spacing: int) -> Column:
    """Return a predicate that selects about one in ``spacing`` key values as range boundaries.

    The boundaries for a larger spacing are a subset of those for any smaller spacing.
    """
    return expr(
        f"`{key}` IS NOT NULL AND shiftrightunsigned(xxhash64(`{key}`), 1) <= {(2**63 - 1) // spacing}"
    )


def range_number(df: DataFrame, key: str, boundaries: Sequence[Any]) -> Column:
    """Return each row's range index, using binary search.

    The index is the number of ``boundaries`` (sorted ascending) at or below the key. Null keys map to 0.
    """
    array_sql = (
        f"from_json({json.dumps(boundaries)!r}, 'array<{df.select(key).dtypes[0][1]}>')"
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(len(boundaries).bit_length(), 1)))
    )
    next_index_sql = (
        f"IF(get({array_sql}, _below + _step - 1) <= `{key}`, _below + _step, _below)"
    )
    return expr(f"aggregate(array({steps}), 0, (_below, _step) -> {next_index_sql})")
