"""Skew-resistant lookback and lookahead operators for per-key time series.

A window partitioned only by key would sort all of a hot key's events in one task. These operators sort a
key's distinct timestamps within hourly buckets, then link the buckets using one row per hour. Timestamp
resolution bounds the bucket size and the date range bounds the bucket count, regardless of the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
)

from feedwright.functions.times import to_epoch_seconds
from feedwright.operators.joins import join_aggregate


def _epoch_hour(time_col: str) -> Column:
    return floor(to_epoch_seconds(time_col) / 3600)


def _later_rows_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def build_state_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Return the rows that start a period: each key's first row and every row where ``state_col`` changes.

    Adds the period's sequence number (``number``), previous state (``before``) and end time (``until``);
    unused columns are not computed. Timestamps must be unique per key, and states must be non-null.
    """
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_col)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = df.withColumn("_hour", _epoch_hour(time_col)).withColumn(
        "before", lag(state_col).over(hour_window)
    )
    candidates = lagged_df.filter(f"NOT {state_col} <=> before").withColumns(
        {
            "until": lead(time_col).over(hour_window),
            "_place": row_number().over(hour_window),
            "_candidates": count("*").over(full_hour_window),
            "_closing_state": last(state_col).over(full_hour_window),
            "_apart": expr("IF(before IS NULL, NULL, _hour)"),
        }
    )

    # Put each hour's first row in one window partition per key to check if its state carries over from the previous hour.
    boundary_keys = [*keys, "_apart"]
    boundary_window = Window.partitionBy(*boundary_keys).orderBy(time_col)
    is_unchanged = f"{state_col} <=> before"
    linked_df = candidates.withColumn(
        "before", coalesce("before", lag("_closing_state").over(boundary_window))
    ).withColumns(
        {
            "_offset": F.sum(expr(f"_candidates - int({is_unchanged})")).over(
                boundary_window
            )
            - col("_candidates"),
            "_next_start": F.min(expr(f"IF({is_unchanged}, until, {time_col})")).over(
                _later_rows_window(boundary_keys, time_col)
            ),
        }
    )

    period_cols = {
        "number": first("_offset").over(hour_window) + col("_place"),
        "until": coalesce("until", first("_next_start").over(hour_window)),
    }
    return (
        linked_df.withColumns(period_cols)
        .filter(f"NOT {is_unchanged}")
        .select(*df.columns, "number", "before", "until")
    )


def min_over_later_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """For each key and distinct timestamp, return the minimum of each value column over the key's strictly later rows."""
    min_exprs = [F.min(name).alias(name) for name in value_cols]
    hour_keys = [*keys, "_hour"]
    timestamp_mins = (
        df.groupBy(*keys, time_col)
        .agg(*min_exprs)
        .withColumn("_hour", _epoch_hour(time_col))
    )
    later_hour_exprs = [
        F.min(name).over(_later_rows_window(keys, "_hour")).alias(f"_later_{name}")
        for name in value_cols
    ]
    later_hour_mins = (
        timestamp_mins.groupBy(*hour_keys)
        .agg(*min_exprs)
        .select(*hour_keys, *later_hour_exprs)
    )
    same_hour_mins = timestamp_mins.withColumns(
        {
            name: F.min(name).over(_later_rows_window(hour_keys, time_col))
            for name in value_cols
        }
    )
    joined_df = join_aggregate(same_hour_mins, later_hour_mins, hour_keys)
    return joined_df.select(
        *keys,
        time_col,
        *(least(name, f"_later_{name}").alias(name) for name in value_cols),
    )


def join_as_of_day(
    facts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each fact the ``value_col`` of its key's latest change on or before its day, or null if there is none.

    Both DataFrames must have at most one row per key and day, and the values in ``changes`` must be non-null.
    """
    combined_df = changes.select(*keys, day_col, value_col).unionByName(
        facts.withColumn("_is_fact", lit(True)), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(day_col, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = combined_df.withColumn(
        value_col, last(value_col, ignorenulls=True).over(fill_window)
    )
    return filled_df.filter("_is_fact").select(*facts.columns, value_col)
