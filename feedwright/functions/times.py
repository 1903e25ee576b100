"""Helpers for timezone-naive timestamps (``timestamp_ntz``). Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    substring_index,
    to_date,
    to_timestamp_ntz,
    trunc,
)

STORE_TIMEZONE = "America/Phoenix"


def moment(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is comparable with source timestamps and allows predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat(' ')}'")


def format_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``. Nulls are preserved."""
    return substring_index(call_function("string", time), ".", 1)


def utc_to_store_time(utc_col: str) -> Column:
    """Convert a UTC timestamp to the store time zone.

    The zone has been fixed at UTC-7 since 1968, so only earlier timestamps need the slow time zone lookup.
    """
    return expr(
        f"IF({utc_col} < TIMESTAMP_NTZ '1968-01-01', convert_timezone('UTC', '{STORE_TIMEZONE}', {utc_col}),"
        f" {utc_col} - INTERVAL 7 HOURS)"
    )


def parse_folder_timestamp(stamp: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` string as a timestamp."""
    return to_timestamp_ntz(stamp, lit("yyyyMMddHHmmss"))


def to_epoch_seconds(time: str) -> Column:
    """Convert a timestamp to Unix epoch seconds, dropping fractional seconds."""
    # The cast truncates toward zero, so measure from 0001-01-01 to keep the interval non-negative.
    return expr(
        f"bigint({time} - TIMESTAMP_NTZ '0001-01-01') + unix_date(DATE '0001-01-01') * 86400L"
    )


def truncate_to_month(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time), "month")
