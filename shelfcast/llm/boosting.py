"""Gradient-boosted trees for binary classification, trained and scored with DataFrame expressions.

Features are small integers. Each tree level takes one aggregation, which sums the gradients of the
logistic loss by node, feature and value; only these bounded histograms are collected. The sums use
fixed-point integers, so the model doesn't depend on how the rows are partitioned.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

MAX_FEATURE_VALUE = 255
_FIXED_POINT_SCALE = 1 << 20
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: maximum tree count and depth, learning rate and minimum split gain."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    min_gain: float = 2.0


@dataclass
class Tree:
    """A decision tree. Node n routes values <= its threshold to child 2n, and others to 2n + 1."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, node: int = 1, numbered: bool = False) -> str:
        """Build SQL that maps ``features`` to its leaf value, or to its leaf ID if ``numbered``."""
        if node not in self.splits:
            return str(node) if numbered else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left_sql, right_sql = (
            self.sql(child, numbered) for child in (2 * node, 2 * node + 1)
        )
        return f"IF(get(features, {feature}) <= {threshold}, {left_sql}, {right_sql})"


def feature_array(features: Sequence[Column]) -> Column:
    """Build the ``features`` array column, with values floored and clamped to [0, 255]."""
    clamped = (
        F.least(F.greatest(F.floor(f), F.lit(0)), F.lit(MAX_FEATURE_VALUE))
        for f in features
    )
    return F.array(*(value.cast("short") for value in clamped)).alias("features")


def probability(trees: Sequence[Tree]) -> Column:
    """Predict the positive-class probability from the ``features`` column."""
    return F.expr(f"1 / (1 + exp(-({' + '.join(tree.sql() for tree in trees)})))")


def fit_trees(
    train_df: DataFrame, params: BoostingParams = BoostingParams()
) -> list[Tree]:
    """Train on rows with ``features`` and a boolean ``label``. With no rows, the model predicts 0.5."""
    counts_df = train_df.groupBy("features").agg(
        F.count("label").alias("rows"), F.count_if("label").alias("positives")
    )
    counts_df = materialize(counts_df, "examples")
    num_rows, num_positives = (
        n or 0 for n in counts_df.agg(F.sum("rows"), F.sum("positives")).first()
    )
    trees = [
        Tree(values={1: math.log((num_positives + 1) / (num_rows - num_positives + 1))})
    ]
    for _ in range(params.trees):
        tree = _grow_tree(counts_df.withColumn("predicted", probability(trees)), params)
        if not tree.splits:
            break
        trees.append(tree)
    return trees


def _grow_tree(counts_df: DataFrame, params: BoostingParams) -> Tree:
    tree, active_nodes = Tree(), [1]
    for _ in range(params.depth):
        histograms = _build_histograms(counts_df, tree, active_nodes)
        active_nodes = []
        for node, bins in histograms.items():
            gain, feature, threshold, newton_steps = _find_best_split(bins)
            if gain > params.min_gain:
                tree.splits[node] = feature, threshold
                for child, step in enumerate(newton_steps, 2 * node):
                    tree.values[child] = params.learning_rate * step
                    active_nodes.append(child)
        if not active_nodes:
            break
    return tree


def _build_histograms(
    counts_df: DataFrame, tree: Tree, nodes: Sequence[int]
) -> dict[int, list[Row]]:
    """Collect each node's negative gradient and Hessian sums, sorted by feature and value."""
    gradients_df = counts_df.selectExpr(
        f"{tree.sql(numbered=True)} AS node",
        f"bigint({_FIXED_POINT_SCALE} * (positives - rows * predicted)) AS slope",
        f"bigint({_FIXED_POINT_SCALE} * rows * predicted * (1 - predicted)) AS curvature",
        "features",
    )
    histogram_df = (
        gradients_df.where(F.col("node").isin(nodes))
        .select("*", F.posexplode_outer("features").alias("feature", "value"))
        .groupBy("node", "feature", "value")
        .agg(
            *(
                (F.sum(name) / _FIXED_POINT_SCALE).alias(name)
                for name in ("slope", "curvature")
            )
        )
    )
    histograms = defaultdict(list)
    for row in sorted(histogram_df.collect()):
        histograms[row.node].append(row)
    return histograms


def _find_best_split(bins: Sequence[Row]) -> tuple[float, int, int, list[float]]:
    """Return the best split's gain, feature and threshold, and the Newton step for each child.

    Thresholds are midpoints between adjacent values, so an unseen value goes to the nearer side.
    """
    total_gradient = sum(row.slope for row in bins if row.feature == 0)
    total_hessian = sum(row.curvature for row in bins if row.feature == 0)
    parent_score = total_gradient * total_gradient / (total_hessian + _L2_PENALTY)
    candidates = [(-math.inf, 0, 0, [])]
    for feature, feature_bins in groupby(bins, key=lambda row: row.feature):
        left_sums = 0.0, 0.0
        for row, next_row in pairwise(feature_bins):
            left_sums = left_sums[0] + row.slope, left_sums[1] + row.curvature
            child_sums = left_sums, (
                total_gradient - left_sums[0],
                total_hessian - left_sums[1],
            )
            gain = sum(g * g / (h + _L2_PENALTY) for g, h in child_sums) - parent_score
            newton_steps = [g / (h + _L2_PENALTY) for g, h in child_sums]
            candidates.append(
                (gain, feature, (row.value + next_row.value) // 2, newton_steps)
            )
    return max(candidates, key=lambda candidate: candidate[0])
