"""Join helpers that handle skewed keys and dimensions too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

BROADCAST_THRESHOLD_BYTES = 50 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    limit: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if it is at most ``limit`` bytes to avoid shuffling the facts.

    Falls back to a regular shuffle join if the dimension is larger or its size is unknown.
    """
    can_broadcast = estimate_size_bytes(dimension) <= limit
    return facts.join(broadcast(dimension) if can_broadcast else dimension, key, how)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a DataFrame that was just aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    no downstream step relies on the join's partitioning. Wrapping the keys in no-op expressions that are opaque
    to the optimizer ensures both. This adds no cost when ``agg_df`` is small enough to broadcast.
    """
    opaque_keys = {key: expr(f"greatest(`{key}`, `{key}`)") for key in keys}
    return df.join(agg_df.withColumns(opaque_keys), list(keys), how).withColumns(
        opaque_keys
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other_df``. Keys containing a null never match."""
    return join_aggregate(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no matching key in ``other_df``, the complement of :func:`semi_join`."""
    return join_aggregate(df, other_df.select(*keys).distinct(), keys, "left_anti")


def prefilter_for_join(
    df: DataFrame,
    stored_df: DataFrame,
    key: str,
    limit: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Filter a large table at scan time to the rows needed for a later join with ``stored_df``.

    The join keys are broadcast if they fit in ``limit`` bytes. Otherwise the table is returned unfiltered, since
    filtering would require the same shuffle this is meant to avoid.
    """
    keys = stored_df.select(key)
    return (
        df.join(broadcast(keys), key, "left_semi")
        if estimate_size_bytes(keys) <= limit
        else df
    )


def with_group_count(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the group's row count to each row. Avoids a window, which would send the whole group to one task."""
    return join_aggregate(
        df, df.groupBy(*keys).agg(count("*").alias(output_col)), keys, "left"
    )
