"""Data quality profiling for keys, foreign keys and string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from feedwright.functions.columns import alias_columns
from feedwright.operators.skew import repartition_unless_skewed


def profile_keys(df: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Return a single row of duplicate, version and conflict counts for a versioned table.

    Rows with a null in the key count towards ``total_rows`` and ``null_key_rows`` only. Counts are
    rolled up in stages: by distinct row, by key and timestamp, then by key.
    """
    row_counts = (
        repartition_unless_skewed(df, keys)
        .groupBy(*df.columns)
        .agg(expr("count(*) AS _rows"))
    )
    version_counts = row_counts.groupBy(*keys, stamp).agg(
        expr("sum(_rows) AS _rows"), expr("count(*) AS _different")
    )
    key_counts = version_counts.groupBy(*keys).agg(
        *alias_columns(
            _rows="sum(_rows)", _different="sum(_different)", _stamps="count(*)"
        )
    )
    key_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    metrics = alias_columns(
        total_rows="sum(_rows)",
        null_key_rows=f"sum(_rows) FILTER (WHERE NOT ({key_not_null}))",
        copy_rows=f"sum(_rows - _different) FILTER (WHERE {key_not_null})",
        distinct_keys=f"count_if({key_not_null})",
        versioned_keys=f"count_if({key_not_null} AND _stamps > 1)",
        conflicting_keys=f"count_if({key_not_null} AND _different > _stamps)",
    )
    return key_counts.agg(*metrics).fillna(0)


def profile_string_columns(df: DataFrame, special_pattern: str) -> DataFrame:
    """Profile string columns in one pass, one row each. ``special_rows`` counts values matching ``special_pattern``."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.unpivot([], string_cols, "column_name", "value").withColumn(
        "weight", lit(1)
    )
    # Add a zero-weight row per column so every column appears in the profile even if the input is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(string_cols)), lit(None), lit(0)
    )
    value_counts = (
        unpivoted_df.union(placeholders)
        .groupBy("column_name", "value")
        .agg(expr("sum(weight) AS n"))
    )
    metrics = alias_columns(
        total_rows="sum(n)",
        null_rows="sum(n) FILTER (WHERE value IS NULL)",
        empty_rows="sum(n) FILTER (WHERE value = '')",
        distinct_values="count_if(value <> '')",
        max_length="max(length(value))",
        special_rows=F.sum(when(col("value").rlike(special_pattern), col("n"))),
    )
    return value_counts.groupBy("column_name").agg(*metrics).fillna(0)
