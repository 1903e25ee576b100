"""Exact co-occurrence counts for item pairs, even when one basket contains the entire catalogue.

Only baskets of bounded size are exploded into pairs within a single task. Large baskets use prefix filtering
from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006): a pair that shares ``k`` baskets must co-occur
in one that is not among either item's ``k - 1`` largest. Those baskets are therefore excluded from candidate
generation for that item, and only probed afterwards to complete the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, collect_list, count, desc, sort_array

from feedwright.operators.joins import join_aggregate
from feedwright.operators.skew import get_shuffle_partitions
from feedwright.operators.versions import top_per_key
from feedwright.scratch import materialize, materialize_measured

MAX_SMALL_BASKET_SIZE = 128


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that co-occur in at least ``min_baskets`` baskets, counted in ``baskets``.

    The input must contain distinct (``basket``, ``item``) rows.
    """
    frequent_items = (
        df.groupBy("item").count().filter(f"count >= {min_baskets}").select("item")
    )
    basket_sizes = df.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    sized_df = join_aggregate(
        join_aggregate(df, frequent_items, ["item"], "left_semi"),
        basket_sizes,
        ["basket"],
    )
    sized_df, metrics = materialize_measured(
        sized_df, "sized-baskets", largest=F.max("size")
    )

    pairs = _generate_small_basket_pairs(sized_df.filter(f"size <= {size_threshold}"))
    if (metrics["largest"] or 0) > size_threshold:
        pairs = _add_large_basket_pairs(
            pairs,
            sized_df.filter(f"size > {size_threshold}"),
            min_baskets,
            size_threshold,
        )
    return _sum_pair_counts(pairs).filter(f"baskets >= {min_baskets}")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def _generate_small_basket_pairs(df: DataFrame) -> DataFrame:
    baskets = df.groupBy("basket").agg(sort_array(collect_list("item")).alias("items"))
    exploded_df = baskets.selectExpr("items", "posexplode(items) AS (place, a)")
    return exploded_df.selectExpr(
        "a", "explode(slice(items, place + 2, size(items))) AS b", "1 AS baskets"
    )


def _add_large_basket_pairs(
    small_pairs: DataFrame, large_df: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    largest_first = [desc("size"), asc("basket")]
    suffix_df = top_per_key(large_df, ["item"], largest_first, min_baskets - 1).select(
        "basket", "item"
    )
    prefix_df = large_df.join(suffix_df, ["basket", "item"], "left_anti")
    candidates = materialize(
        _sum_pair_counts(
            small_pairs.union(_generate_tiled_pairs(prefix_df, tile_size))
        ),
        "candidate-pairs",
    )

    def probe_suffix(item_col: str, other_col: str, lookup_df: DataFrame) -> DataFrame:
        probes = candidates.join(
            suffix_df.withColumnRenamed("item", item_col), item_col
        )
        matches = probes.join(
            lookup_df.selectExpr("basket", f"item AS {other_col}"),
            ["basket", other_col],
            "left_semi",
        )
        return matches.selectExpr("a", "b", "1 AS baskets")

    return candidates.union(probe_suffix("a", "b", large_df)).union(
        probe_suffix("b", "a", prefix_df)
    )


def _generate_tiled_pairs(df: DataFrame, tile_size: int) -> DataFrame:
    """Self-join prefix-filtered baskets in tiles of about ``tile_size`` items per side, distributed across all tasks."""
    num_blocks = f"ceil(size / {tile_size})"
    item_block = f"pmod(xxhash64(item), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1))"
    replicated_df = df.selectExpr("basket", "item", item_block, all_blocks)
    tile_keys = ["basket", "row", "column"]
    # Set the partition count explicitly so AQE does not coalesce this small input, which expands ~100x, into one task.
    left_df = replicated_df.toDF("basket", "a", "row", "column").repartition(
        get_shuffle_partitions(df), *tile_keys
    )
    right_df = replicated_df.toDF("basket", "b", "column", "row")
    return (
        left_df.join(right_df.hint("merge"), tile_keys)
        .filter("a < b")
        .selectExpr("a", "b", "1 AS baskets")
    )
