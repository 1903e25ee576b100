"""Skew detection for keys with too many rows to process in a single task.

Skew is estimated from a sample of the key columns. The estimate affects only the query plan, not the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

SAMPLED_SHARE = 0.01
# A key with at most this many sampled rows is never considered hot, even if it dominates a small table.
HOT_KEY_NOISE_FLOOR = 20
# Each post-shuffle aggregation holds all of a task's rows in memory, at many times the size Spark uses for planning.
ROWS_PER_TASK = 250_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than the average shuffle partition. Triggers a small Spark job."""
    return _estimate_skew_and_row_count(df, keys)[0]


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that downstream aggregations and windows that include them share one shuffle.

    The partition count scales with the row count to limit task size. If there is a hot key, the input is returned
    unchanged, and each downstream step does a map-side reduction before its own shuffle.
    """
    is_skewed, row_count = _estimate_skew_and_row_count(df, keys)
    if is_skewed:
        return df
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(
        max(
            ceil(row_count / ROWS_PER_TASK),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def _estimate_skew_and_row_count(
    df: DataFrame, keys: Sequence[str]
) -> tuple[bool, float]:
    """Return whether there is a hot key, and the estimated row count."""
    key_counts = df.select(*keys).sample(SAMPLED_SHARE, seed=1).groupBy(*keys).count()
    max_count, sample_size = key_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    return (
        max_count > max(HOT_KEY_NOISE_FLOOR, sample_size / get_shuffle_partitions(df)),
        sample_size / SAMPLED_SHARE,
    )
