"""Exact running totals and quantiles over groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log1p, signum, when


def log_bucket(value: Column) -> Column:
    """Return a non-decreasing log-scale bucket ID. Buckets are 1% wide, so a few thousand cover any range of amounts."""
    return floor(signum(value) * log1p(F.abs(value)) * 100)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per key, ordered by ``bucket`` and then ``order_by``.

    Rows are sorted only within their bucket, then offset by the subtotals of the preceding buckets.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = df.withColumn("_band", bucket)
    subtotals = bucketed_df.groupBy(*bucket_keys).agg(F.sum(weight).alias("_subtotal"))
    preceding_total = F.sum("_subtotal").over(
        Window.partitionBy(*keys).orderBy("_band")
    ) - col("_subtotal")
    offsets = subtotals.select(*bucket_keys, preceding_total.alias("_offset"))
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = bucketed_df.join(offsets, bucket_keys)
    return joined_df.select(
        *df.columns,
        (col("_offset") + F.sum(weight).over(bucket_window)).alias(output_col),
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each row from 1 to ``levels`` on each non-null measure, by the fraction of rows strictly below it.

    Ties get the same score. The exact lower bound of each score is computed from value counts. These few
    thresholds are collected and inlined as literals, so the input rows are never sorted or joined.
    """
    unpivoted_df = (
        df.select(*measures.values())
        .toDF(*measures)
        .unpivot([], list(measures), "measure", "value")
    )
    value_counts = unpivoted_df.groupBy("measure", "value").count()
    cumulative_counts = with_running_total(
        value_counts,
        ["measure"],
        log_bucket(col("value")),
        ["value"],
        col("count"),
        "up_to",
    )
    score = expr(
        f"int({levels} * (up_to - count) DIV {max(df.count(), 1)}) + 1 AS score"
    )
    thresholds = (
        cumulative_counts.groupBy("measure", score)
        .agg(F.min("value").alias("least"))
        .collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for name, level, lower_bound in sorted(thresholds):
        scores[name] = when(measures[name] >= lit(lower_bound), level).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
