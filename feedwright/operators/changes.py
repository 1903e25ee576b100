"""Predicates that select changed rows. Each compares a bare column with a literal to allow predicate pushdown."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from feedwright.functions.times import moment
from feedwright.periods import TimeWindow


def written_at(stamp: str, *run_times: datetime) -> Column:
    """Match rows whose timestamp equals one of the given upstream batch run times."""
    return col(stamp).isin(*map(moment, run_times))


def written_at_or_before(stamp: str, cutoff: datetime) -> Column:
    """Match rows written at or before ``cutoff``."""
    return col(stamp) <= moment(cutoff)


def written_before(stamp: str, cutoff: datetime) -> Column:
    return col(stamp) < moment(cutoff)


def written_since(stamp: str, cutoff: datetime) -> Column:
    return col(stamp) >= moment(cutoff)


def written_within(stamp: str, window: TimeWindow) -> Column:
    return written_since(stamp, window.start) & written_before(stamp, window.end)


def within_lookback(date_column: str, end: datetime, days: int) -> Column:
    """Match rows dated at most ``days`` before ``end``. Enables partition pruning on tables partitioned by day."""
    return col(date_column) >= expr(f"DATE '{end.date() - timedelta(days=days)}'")
