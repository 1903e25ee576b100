"""Gradient-boosted decision trees for two classes, trained and applied with built-in functions only.

Features are cut into quantile bins, and rows with the same bins are counted once. A tree grows level by level:
one aggregation sums the gradients and curvatures of the log loss per node, feature and bin, and the best splits
are read off that histogram, whose size does not depend on the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from feedwright.llm.columns import nested_literal, let_bind
from feedwright.scratch import materialize

# The upper edge of the last bin, and the threshold of a node that sends every row to the left.
UNBOUNDED = 1e300


@dataclass(frozen=True)
class Tree:
    """A full binary tree. Node n sends a row to 2n + 1, or to 2n + 2 if its feature is above its threshold."""

    features: tuple[int, ...] = ()
    thresholds: tuple[float, ...] = ()
    leaves: tuple[float, ...] = (0.0,)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one ``depth``, whose leaves add up to the log-odds of the positive class."""

    depth: int
    trees: tuple[Tree, ...] = ()

    def probability(self, features: Column) -> Column:
        def log_odds(values: Column) -> Column:
            def add(total: Column, tree: Column) -> Column:
                return (
                    total + tree["leaves"][_find_leaf_index(tree, values, self.depth)]
                )

            return aggregate(_trees_to_literal(self.trees), lit(0.0), add)

        return 1 / (1 + exp(-let_bind(features, log_odds)))


def train_boosted_trees(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    trees: int = 12,
    depth: int = 3,
    bins: int = 32,
    learning_rate: float = 0.5,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Learn from all rows whose boolean ``label`` is not null. ``penalty`` is the L2 weight on the leaves.

    A null feature counts as lower than any other. Without rows, every probability is one half.
    """
    labelled = rows.filter(col(label).isNotNull())
    quantiles = [number / bins for number in range(1, bins)]
    edges = labelled.select(
        *(percentile_approx(col(name).cast("double"), quantiles) for name in features)
    ).first()
    binned = array(
        *(
            _round_up_to_bin_edge(col(name), sorted(set(cuts or ())))
            for name, cuts in zip(features, edges)
        )
    )
    counts = count("*").alias("rows"), count_if(label).alias("positives")
    tallies = labelled.groupBy(binned.alias("values")).agg(*counts)
    cells = materialize(tallies, "feature-bins")

    model = BoostedTrees(depth)
    for _ in range(trees):
        scored = cells.withColumn("chance", model.probability(col("values")))
        losses = scored.selectExpr(
            "values",
            "rows * chance - positives AS gradient",
            "rows * chance * (1 - chance) AS curvature",
        )
        tree = Tree()
        for level in range(depth):
            tree = _split_leaves(
                tree, _build_gradient_histogram(losses, tree, level), penalty
            )
        shrunk = replace(
            tree, leaves=tuple(learning_rate * leaf for leaf in tree.leaves)
        )
        model = BoostedTrees(depth, (*model.trees, shrunk))
    return model


def _trees_to_literal(trees: Iterable[Tree]) -> Column:
    """Trees as one constant, so that the plan, and the code generated for it, stays the same as they grow."""
    schema = "array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"
    return nested_literal([asdict(tree) for tree in trees], schema)


def _find_leaf_index(tree: Column, values: Column, depth: int) -> Column:
    def descend(node: Column, _: Column) -> Column:
        return 2 * node + when(
            values[tree["features"][node]] > tree["thresholds"][node], 2
        ).otherwise(1)

    return aggregate(array_repeat(lit(0), depth), lit(0), descend) - (2**depth - 1)


def _round_up_to_bin_edge(value: Column, edges: Sequence[float]) -> Column:
    """The value rounded up to the next edge, which falls on the same side of every threshold as the value itself."""
    bounds = nested_literal([*edges, UNBOUNDED], "array<double>")
    return array_min(
        F.filter(
            bounds, lambda edge: value.isNull() | (least(value, lit(UNBOUNDED)) <= edge)
        )
    )


def _build_gradient_histogram(losses: DataFrame, tree: Tree, depth: int) -> list[Row]:
    placed = losses.withColumn(
        "leaf", _find_leaf_index(_trees_to_literal([tree])[0], col("values"), depth)
    )
    by_feature = placed.select(
        "leaf", "gradient", "curvature", posexplode("values").alias("feature", "edge")
    )
    return (
        by_feature.groupBy("leaf", "feature", "edge")
        .sum("gradient", "curvature")
        .collect()
    )


def _split_leaves(tree: Tree, histogram: Sequence[Row], penalty: float) -> Tree:
    """Split every leaf where the second-order estimate of the loss falls most."""
    sums = defaultdict(list)
    for leaf, feature, edge, gradient, curvature in sorted(histogram):
        sums[leaf, feature].append((edge, gradient, curvature))

    best = dict.fromkeys(range(len(tree.leaves)), (-1.0, 0, UNBOUNDED, (0.0, 0.0)))
    for (leaf, feature), bins in sums.items():
        edges, gradients, curvatures = zip(*bins)
        for edge, gradient, curvature in zip(
            (*edges[:-1], UNBOUNDED), accumulate(gradients), accumulate(curvatures)
        ):
            sides = (gradient, curvature), (
                sum(gradients) - gradient,
                sum(curvatures) - curvature,
            )
            gain = sum(slope**2 / (weight + penalty) for slope, weight in sides)
            # Sums differ in their last digits from run to run, which must not decide between equal splits.
            if gain > best[leaf][0] + 1e-9 * (1 + gain):
                best[leaf] = (
                    gain,
                    feature,
                    edge,
                    tuple(-slope / (weight + penalty) for slope, weight in sides),
                )
    _, features, thresholds, pairs = zip(*best.values())
    return Tree(tree.features + features, tree.thresholds + thresholds, sum(pairs, ()))
