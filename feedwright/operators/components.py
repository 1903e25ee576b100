"""Connected components for large graphs, including those with long paths and high-degree nodes.

Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected components in MapReduce and
beyond", 2014). Each edge points from its larger node to its smaller one, and each iteration redirects edges to
still smaller nodes, until every component is a star around its minimum. An iteration takes two aggregations and
two joins, never adds edges and never collects a node's neighbours. Each is materialized in the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, expr

from feedwright.operators.joins import join_aggregate
from feedwright.scratch import materialize, materialize_measured


def cluster_by_shared_values(
    df: DataFrame, id_column: str, match_keys: Sequence[str]
) -> DataFrame:
    """Cluster the bigint ids in ``id_column`` that share ``match_keys`` values, directly or transitively.

    Each id is linked only to the smallest id with the same value, so the edge count stays linear even when
    millions of ids share a value. The result has the same form as :func:`connected_components`.
    """
    keyed_ids = df.select(col(id_column).alias("a"), *match_keys)
    id_bounds = keyed_ids.groupBy(*match_keys).agg(
        expr("min(a) AS b"), expr("max(a) AS _greatest")
    )
    edges = join_aggregate(keyed_ids, id_bounds.filter("b < _greatest"), match_keys)
    return connected_components(edges.select("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between bigints ``a`` and ``b``, map each linked ``node`` to its component's minimum (``root``)."""
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = materialize(directed_edges.distinct(), "links")
    while True:
        current_edges, metrics = materialize_measured(
            _contract_edges(current_edges), "links", unsettled=count_if("moved")
        )
        if not metrics["unsettled"]:
            return current_edges.select("node", "root").union(
                current_edges.select("root", "root").distinct()
            )


def with_component_root(
    df: DataFrame, roots: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add each id's component root as ``output_column``. An id with no edges is its own root."""
    joined = df.join(roots.toDF(id_column, "_root"), id_column, "left")
    return joined.select(*df.columns, coalesce("_root", id_column).alias(output_column))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one iteration: point each edge at its root's smallest root, then link a node's other roots to its smallest."""
    next_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("onward")
    )
    shortcut_edges = join_aggregate(edges, next_roots, ["root"], "left").selectExpr(
        "node", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
    )
    min_roots = shortcut_edges.groupBy("node").agg(F.min("root").alias("least"))
    contracted_edges = join_aggregate(shortcut_edges, min_roots, ["node"]).selectExpr(
        "IF(root = least, node, root) AS node",
        "least AS root",
        "moved OR root <> least AS moved",
    )
    return contracted_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
