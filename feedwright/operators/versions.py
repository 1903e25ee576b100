"""Deduplication and latest-version selection for keyed records.

Every ``row_number`` here is filtered immediately, so Spark applies the limit both before and after the shuffle.
Even a key with billions of versions shuffles only a few rows per task. Null timestamps are treated as oldest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, first, lag, row_number, struct

from feedwright.operators.joins import join_aggregate
from feedwright.operators.skew import has_hot_key


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``."""
    ranked_df = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Deterministic as long as only exact duplicates can tie in ``order_by``."""
    return top_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def latest_with_tie_flag(rows: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Return one latest row per non-null key, flagged as ``tied`` if another row has the same timestamp.

    The second-ranked row is enough to detect a tie, so only the top two rows per key are compared.
    """
    newest_first = [desc(stamp)]
    top_two_df = top_per_key(
        rows.dropna(subset=list(keys)), keys, newest_first, 2, "_position"
    )
    peer_count = count("*").over(Window.partitionBy(*keys).orderBy(*newest_first))
    return (
        top_two_df.withColumn("tied", peer_count > 1)
        .filter("_position = 1")
        .drop("_position")
    )


def newest_if_unique(rows: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Return the latest row per non-null key, dropping keys whose latest timestamp is tied, even by an exact duplicate."""
    return latest_with_tie_flag(rows, keys, stamp).filter("NOT tied").drop("tied")


def newest_distinct(
    rows: DataFrame, keys: Sequence[str], stamp: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows at each key's latest timestamp. Null is treated as a regular key value.

    Uses one shuffle, on ``keys`` or the subset given in ``spread_by``, which downstream steps can reuse.
    If those keys are skewed, deduplication and latest-timestamp filtering run as separate steps instead.
    """
    spread_by = spread_by or keys
    if has_hot_key(rows, spread_by):
        deduplicated_df = rows.distinct().withColumn("_key", struct(*keys))
        return drop_superseded(deduplicated_df, ["_key"], stamp).drop("_key")

    # Pack non-key columns into a struct so wide rows are shuffled as is and unpacked only for duplicate keys.
    version_struct = struct(
        stamp, *(name for name in rows.columns if name not in (*keys, stamp))
    )
    newest_first = Window.partitionBy(*keys).orderBy(desc("_version"))
    comparison_cols = {
        "_newest": first(f"_version.{stamp}").over(
            newest_first.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_previous": lag("_version").over(newest_first),
    }
    return (
        rows.select(*keys, version_struct.alias("_version"))
        .repartition(*spread_by)
        .withColumns(comparison_cols)
        .filter(f"_version.{stamp} <=> _newest AND NOT _version <=> _previous")
        .select(
            *(name if name in keys else f"_version.{name}" for name in rows.columns)
        )
    )


def drop_superseded(rows: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Drop rows whose key has a newer timestamp. Duplicates and rows with a null in the key are retained.

    Intended for batch timestamps, which any number of a key's rows may share. Aggregates and joins back
    instead of ranking, and joins only the keys that have more than one timestamp.
    """
    revised_keys = (
        rows.groupBy(*keys)
        .agg(
            F.max(stamp).alias("_newest"),
            expr(
                f"min({stamp}) < max({stamp}) OR count({stamp}) < count(*) AS _revised"
            ),
        )
        .filter("_revised")
        .drop("_revised")
    )
    joined_df = join_aggregate(rows, revised_keys, keys, "left")
    return joined_df.filter(f"_newest IS NULL OR {stamp} = _newest").select(
        *rows.columns
    )
