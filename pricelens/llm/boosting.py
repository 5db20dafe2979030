"""Gradient-boosted decision trees for binary classification, trained and scored with DataFrame operations only.

Trees are grown level-wise from histograms, using the second-order gain of Chen and Guestrin (KDD 2016). One
aggregation per level sums the logistic loss gradients by node, feature and bin, and only that histogram
is collected to the driver. Scoring uses a single SQL expression of nested conditionals.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    expr,
    percentile,
    posexplode,
    rint,
)

from pricelens.workspace import cached

_ROWS_PER_TASK = 50_000
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


class Tree(NamedTuple):
    """A decision tree rooted at node 1. Node n routes a row to 2n if feature <= threshold, otherwise to 2n + 1."""

    splits: dict[int, tuple[int, float]]
    values: dict[int, float]


class BoostedTrees(NamedTuple):
    """A tree ensemble whose predicted log-odds are `base` plus one leaf value from each of the `trees`."""

    base: float
    trees: list[Tree]

    def probability(self, features: Sequence[str]) -> Column:
        """Return the positive-class probability, given SQL expressions for the features in training order."""
        terms = [
            f"{self.base!r}D",
            *(_tree_to_sql(tree, features) for tree in self.trees),
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def _tree_to_sql(tree: Tree, features: Sequence[str], node: int = 1) -> str:
    if node not in tree.splits:
        return f"{tree.values[node]!r}D"
    feature, threshold = tree.splits[node]
    left_sql, right_sql = (
        _tree_to_sql(tree, features, child) for child in (2 * node, 2 * node + 1)
    )
    return f"if({features[feature]} <= {threshold!r}D, {left_sql}, {right_sql})"


class _GradientStats(NamedTuple):
    gradient: float
    hessian: float

    def step(self) -> float:
        return -self.gradient / (self.hessian + _L2_PENALTY)

    def gain(self) -> float:
        return -self.gradient * self.step()


def _find_best_split(
    histogram: dict[int, list[tuple[int, float, float]]],
) -> tuple[int, int, _GradientStats, _GradientStats] | None:
    """Return a node's best split as (feature, last left bin, left stats, right stats); None if the gain is too low."""
    best_split, best_gain = None, _MIN_GAIN
    for feature, bin_stats in histogram.items():
        bins, gradients, hessians = zip(*bin_stats)
        *prefix_sums, parent = map(
            _GradientStats,
            itertools.accumulate(gradients),
            itertools.accumulate(hessians),
        )
        for split_bin, left in zip(bins, prefix_sums):
            right = _GradientStats(
                parent.gradient - left.gradient, parent.hessian - left.hessian
            )
            if (gain := left.gain() + right.gain() - parent.gain()) > best_gain:
                best_split = (feature, split_bin, left, right)
                best_gain = gain
    return best_split


def _quantize(value: Column) -> Column:
    """Round to a multiple of 2^-24 so that sums don't depend on how the rows are partitioned."""
    return rint(value * float(1 << 24)) / float(1 << 24)


def _grow_tree(
    binned_df: DataFrame,
    model: BoostedTrees,
    features: Sequence[str],
    bin_edges: list[list[float]],
    depth: int,
    learning_rate: float,
) -> Tree:
    prediction = col("fitted")
    gradients_df = binned_df.withColumn(
        "fitted", model.probability(features)
    ).withColumns(
        {
            "gradient": _quantize(prediction - col("label")),
            "hessian": _quantize(prediction * (1 - prediction)),
        }
    )
    tree = Tree({}, {1: 0.0})
    for level in range(depth):
        node_col = expr(
            _tree_to_sql(
                Tree(tree.splits, {node: node for node in tree.values}), features
            )
        ).cast("int")
        exploded_df = gradients_df.select(
            node_col.alias("node"),
            posexplode("bins").alias("feature", "bin"),
            "gradient",
            "hessian",
        )
        histogram_df = exploded_df.groupBy("node", "feature", "bin").sum(
            "gradient", "hessian"
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, *bin_stats in sorted(histogram_df.collect()):
            histograms[node][feature].append(bin_stats)
        splits = {
            node: _find_best_split(histogram)
            for node, histogram in histograms.items()
            if node >> level
        }
        if not any(splits.values()):
            break
        for node, (feature, split_bin, left, right) in (
            (node, split) for node, split in splits.items() if split
        ):
            tree.splits[node] = (feature, bin_edges[feature][split_bin])
            tree.values.update(
                {
                    2 * node: learning_rate * left.step(),
                    2 * node + 1: learning_rate * right.step(),
                }
            )
    return tree


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    n_trees: int,
    depth: int,
    learning_rate: float,
    n_bins: int = 32,
) -> BoostedTrees:
    """Train a model to predict `label` (0 to 1) from the numeric `features` columns; nulls are not allowed.

    Boosting stops early when no split has enough gain. The model predicts the smoothed class prior for single-class
    data and 0.5 for empty input. Ties between splits go to the first feature and its lowest threshold.
    """
    quantile_levels = [i / n_bins for i in range(n_bins)]
    quantiles = (array_distinct(percentile(name, quantile_levels)) for name in features)
    n_rows, n_positives, *bin_edges = train_df.agg(
        count("*"), F.sum("label"), *quantiles
    ).first()
    if not n_rows:
        return BoostedTrees(0.0, [])
    model = BoostedTrees(
        math.log((n_positives + 0.5) / (n_rows - n_positives + 0.5)), []
    )

    bin_exprs = (
        " + ".join(f"int({name} > {edge!r}D)" for edge in edges)
        for name, edges in zip(features, bin_edges)
    )
    features_df = train_df.select(
        *features, "label", array(*map(expr, bin_exprs)).alias("bins")
    )
    with cached(
        features_df.repartition(math.ceil(n_rows / _ROWS_PER_TASK))
    ) as binned_df:
        for _ in range(n_trees):
            tree = _grow_tree(
                binned_df, model, features, bin_edges, depth, learning_rate
            )
            if not tree.splits:
                break
            model.trees.append(tree)
    return model
