"""Status codes and flags. Codes are compared case-insensitively without trimming, and nulls never match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, upper, when


def matches_code(value: Column | str, code: str) -> Column:
    """Check whether the value equals ``code``, ignoring case. The result is never null."""
    return upper(value).eqNullSafe(code.upper())


def to_int_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def classify(
    value: Column, values_by_label: Mapping[str, Sequence[object]], default: str
) -> Column:
    """Return the first label in ``values_by_label`` that lists the value, or ``default`` if none does."""
    cases = [
        when(value.isin(*values), label) for label, values in values_by_label.items()
    ]
    return coalesce(*cases, lit(default))
