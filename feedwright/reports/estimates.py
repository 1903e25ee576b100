"""Metrics over all sales lines, computed from fixed-size sketches to avoid shuffling the raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from feedwright.environment import Environment
from feedwright.functions.columns import alias_columns
from feedwright.functions.times import to_epoch_seconds, truncate_to_month
from feedwright.sinks.staging import replace_table
from feedwright.sources import Sources

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000


def build_reach_sketches(sales: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of buyers per store and month."""
    lines = sales.dropna(subset=["customer_eid", "location_id"])
    aggregations = alias_columns(
        source_rows="count(*)", buyers=hll_sketch_agg("customer_eid", REACH_PRECISION)
    )
    return lines.groupBy(
        "location_id", *alias_columns(sale_month=truncate_to_month("day_dt"))
    ).agg(*aggregations)


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall. Sketches may span multiple loads."""
    aggregations = alias_columns(
        source_rows="coalesce(sum(source_rows), 0)", buyers="hll_union_agg(buyers)"
    )
    group_keys = ["location_id", "sale_month"]
    subtotals = sketches.groupingSets(
        [group_keys, ["location_id"], ["sale_month"]], *group_keys
    ).agg(*aggregations)
    all_levels = subtotals.unionByName(
        sketches.agg(*aggregations), allowMissingColumns=True
    )
    # Union each sketch with itself to force the estimator that is independent of row order.
    return all_levels.selectExpr(
        *group_keys,
        "source_rows",
        "hll_sketch_estimate(hll_union(buyers, buyers)) AS customers",
    )


def store_reach_estimate(
    spark: SparkSession, folder: str, environment: Environment | None = None
) -> DataFrame:
    """Write mergeable buyer sketches per store and month, and estimate distinct buyers from them."""
    path = (environment or Environment.scratch(spark)).path(
        "reports", "store_reach_summaries"
    )
    return estimate_reach(
        replace_table(build_reach_sketches(Sources(spark, folder).sales()), path)
    )


def sales_lag_quantiles(
    spark: SparkSession, folder: str, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate monthly ingestion lag quantiles for first loads and corrections, in seconds from the start of the sale date."""
    lag = to_epoch_seconds("update_tstmp") - expr("unix_date(day_dt) * 86400L")
    group_keys = alias_columns(
        update_month=truncate_to_month("update_tstmp"),
        kind="IF(update_tstmp > load_tstmp, 'correction', 'first_load')",
    )
    quantiles = percentile_approx(
        lag, [permille / 1000 for permille in permilles], LAG_ACCURACY
    )
    summary = (
        Sources(spark, folder)
        .sales()
        .groupBy(*group_keys)
        .agg(*alias_columns(source_rows="count(*)", lags=quantiles))
    )
    exploded_quantiles = explode(map_from_arrays(lit(list(permilles)), "lags")).alias(
        "permille", "lag_seconds"
    )
    return summary.select("*", exploded_quantiles).select(
        "update_month", "kind", "permille", "source_rows", "lag_seconds"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's values that occur in at least ``share`` of the rows. All ``columns`` must have the same type.

    The first pass collects a few hundred candidates per column, with no false negatives.
    The second pass counts only those candidates, so the counts are exact.
    """
    candidates = df.stat.freqItems(list(columns), share).first()
    candidate_values = df.select(
        *(
            when(
                col(column).isin([value for value in values if value is not None]),
                col(column),
            ).alias(column)
            for column, values in zip(columns, candidates)
        )
    )
    unpivoted = candidate_values.unpivot([], list(columns), "column_name", "key_value")
    counts = unpivoted.groupBy("column_name", "key_value").agg(
        *alias_columns(estimated_rows="count(*)")
    )
    counts_with_totals = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    )
    return counts_with_totals.filter(
        f"key_value IS NOT NULL AND estimated_rows >= total_rows * {share}"
    )


def sales_heavy_hitters(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent customers (such as house cards), products and stores in the sales lines."""
    return find_heavy_hitters(
        Sources(spark, folder).sales(),
        ["customer_eid", "product_id", "location_id"],
        share,
    )
