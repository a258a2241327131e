"""Decompose the top class's margin into per-feature contributions (Saabas, 2014).

A leaf's expected value is its leaf value; a split's is the cover-weighted mean of its children's.
Each split on a row's decision path attributes the change in expected value to its feature.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.boosting.forest import INPUTS_COLUMN, Forest, Tree, map_inputs
from tripcast.functions.columns import named
from tripcast.functions.ranking import decode_label

EPSILON = 1e-9


def explain_top_class(
    forest: Forest, covers: Mapping[int, float], df: DataFrame
) -> DataFrame:
    """Explode ``inputs`` to one row per split feature: feature, label, contribution, base, margin.

    ``covers`` is keyed by node id. An input row's margin is its base plus all its contributions.
    """

    def compute_contributions(values: np.ndarray) -> list[np.ndarray]:
        row_count = values.shape[1]
        margins = np.zeros((len(forest.classes), row_count))
        leaves_by_tree = []
        for tree, leaves in forest.reached_leaves(values):
            margins[tree.class_id] += tree.leaf_values[leaves]
            leaves_by_tree.append(leaves)
        top_class = margins.argmax(axis=0)
        base = np.zeros(row_count)
        totals = np.zeros((row_count, len(forest.features), 2))
        for tree, leaves in zip(forest.trees, leaves_by_tree):
            class_rows = np.flatnonzero(top_class == tree.class_id)
            root_value, by_leaf = _compute_path_contributions(
                tree, covers, forest.features
            )
            base[class_rows] += root_value
            totals[class_rows] += by_leaf[leaves[class_rows]]
        contributions, split_counts = totals.T
        return [
            np.array([top_class, base, margins.max(axis=0)]),
            np.where(split_counts > 0, contributions, np.nan),
        ]

    passthrough_cols = [named(name) for name in df.columns if name != INPUTS_COLUMN]
    contributions_df = map_inputs(
        df, compute_contributions, "top array<double>, credits array<double>"
    )
    exploded_df = contributions_df.select(
        *passthrough_cols, "top", F.posexplode("credits").alias("place", "credit")
    )
    top, contribution = F.col("top"), F.col("credit")
    return exploded_df.filter(~F.isnan(contribution)).select(
        *passthrough_cols,
        decode_label(F.col("place"), forest.features).alias("feature"),
        decode_label(top[0].cast("int"), forest.classes).alias("label"),
        F.when(F.abs(contribution) > EPSILON, contribution)
        .otherwise(0.0)
        .alias("contribution"),
        top[1].alias("base"),
        top[2].alias("margin"),
    )


def _compute_path_contributions(
    tree: Tree, covers: Mapping[int, float], features: tuple
) -> tuple[float, np.ndarray]:
    """Return the root's expected value and (contribution, split count) by leaf and feature."""
    expected = dict(zip(tree.leaf_ids, tree.leaf_values.tolist()))
    for node, split in reversed(tree.splits.items()):
        total_cover = covers[split.below] + covers[split.not_below]
        weight = covers[split.below] / total_cover if total_cover else 0.5
        expected[node] = (
            weight * expected[split.below] + (1 - weight) * expected[split.not_below]
        )
    paths = {tree.root: np.zeros((len(features), 2))}
    for node, split in tree.splits.items():
        for child in {split.below, split.not_below, split.missing}:
            paths[child] = paths[node].copy()
            paths[child][features.index(split.feature)] += (
                expected[child] - expected[node],
                1,
            )
    return expected[tree.root], np.array([paths[leaf] for leaf in tree.leaf_ids])
