"""String cleaning and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_like,
    regexp_replace,
    upper,
    when,
)

# Pet name canonicalization rules. Stored keys depend on these, including the second pattern's trailing space.
BLANK_NAME = "BLANK"
ALPHANUMERIC_PATTERN = "[a-zA-Z0-9]"
SYMBOL_BEFORE_SPACE_PATTERN = "[^a-zA-Z0-9] "


def to_string_or_empty(value: Column | str) -> Column:
    """Cast a value to string, replacing null with ''. Booleans become 'true' or 'false'."""
    return coalesce(call_function("string", value), lit(""))


def sentinel_to_empty(value: Column | str, sentinel: str) -> Column:
    """Cast a value to string, replacing null and the 'unknown' sentinel with ''."""
    return to_string_or_empty(nullif(value, lit(sentinel)))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, replacing null with ''."""
    return to_string_or_empty(regexp_replace(text, r"\s+", " "))


def canonicalize_name(name: Column | str) -> Column:
    """Normalize a pet name for deduplicating registrations: 'Mr. Bo' becomes 'MRBO' and 'a b' becomes 'A B'."""
    has_alphanumeric = regexp_like(name, lit(ALPHANUMERIC_PATTERN))
    return when(
        has_alphanumeric, upper(regexp_replace(name, SYMBOL_BEFORE_SPACE_PATTERN, ""))
    ).otherwise(BLANK_NAME)


def to_upper_alphanumeric(text: Column | str) -> Column:
    """Remove everything except ASCII letters and digits, and convert to uppercase."""
    return upper(regexp_replace(text, "[^a-zA-Z0-9]+", ""))


def concat_full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name. Return null if either is null, to avoid emitting a partial name."""
    return concat(first_name, lit(" "), last_name)


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for signs, spaces, other characters or overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
