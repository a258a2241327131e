"""Refit the leaf values of existing trees while keeping their splits fixed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.boosting.blocks import CachedBlocks, SumsByKey, as_matrix, pack
from tripcast.boosting.forest import INPUTS_COLUMN, Forest
from tripcast.boosting.settings import BoostSettings
from tripcast.boosting.softmax import compute_derivatives
from tripcast.functions.columns import named
from tripcast.functions.ranking import encode_label
from tripcast.sources.tables import create_local_table

# Leaf values this close to 0 are floating-point error from gradients that cancel out.
EPSILON = 1e-9


def refit_leaves(
    forest: Forest,
    df: DataFrame,
    label_col: str,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Refit the leaves and return (node_id, round_no, label, rows, cover, leaf_value) for each.

    ``df`` must contain ``inputs`` and the label column. Leaf assignments are computed once per
    row and tree, so each boosting round is a single aggregation by leaf. Only the learning rate
    and the L2 penalty are used from ``settings``.
    """

    def make_block(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        assignments = [
            idx for _, idx in forest.reached_leaves(as_matrix(batch[INPUTS_COLUMN]))
        ]
        return batch["label"].fill_null(-1).to_numpy(), np.array(assignments)

    df = df.select(
        encode_label(named(label_col), forest.classes).alias("label"), INPUTS_COLUMN
    )
    fitted: list[tuple[int, np.ndarray]] = []
    leaf_rows = []
    with CachedBlocks(pack(df, make_block)) as blocks:
        for round_no in forest.rounds:
            trees = [tree for tree in forest.trees if tree.round_no == round_no]
            shapes = [(tree.class_id, len(tree.leaf_ids)) for tree in trees]
            task = partial(
                _accumulate_leaf_stats, len(forest.classes), tuple(fitted), shapes
            )
            sums = blocks.sum(task, 24 * sum(n_leaves for _, n_leaves in shapes))
            for tree in trees:
                sum_parts = sums.get(
                    (tree.class_id,), np.zeros((2, 3 * len(tree.leaf_ids)))
                )
                counts, gradients, covers = sum_parts.sum(axis=0).reshape(3, -1)
                raw_values = (
                    -settings.learning_rate * gradients / (covers + settings.l2)
                )
                fitted.append((tree.class_id, raw_values))
                values = np.where(np.abs(raw_values) <= EPSILON, 0.0, raw_values)
                leaf_rows += [
                    (
                        node_id,
                        round_no,
                        forest.classes[tree.class_id],
                        int(count),
                        cover,
                        value,
                    )
                    for node_id, count, cover, value in zip(
                        tree.leaf_ids, counts, covers, values
                    )
                ]
    schema = "node_id bigint, round_no int, label string, rows bigint, cover double, leaf_value double"
    return create_local_table(df.sparkSession, leaf_rows, schema)


def _accumulate_leaf_stats(
    class_count: int,
    fitted: Sequence[tuple[int, np.ndarray]],
    shapes: Sequence[tuple[int, int]],
    sums: SumsByKey,
    block: tuple[np.ndarray, np.ndarray],
) -> None:
    """Accumulate per-leaf row counts, gradients and hessians for the round after ``fitted``."""
    labels, assignments = block
    margins = np.zeros((class_count, len(labels)))
    for (class_id, values), leaf_idx in zip(fitted, assignments):
        margins[class_id] += values[leaf_idx]
    gradients, hessians = compute_derivatives(margins, labels)
    for (class_id, n_leaves), leaf_idx in zip(shapes, assignments[len(fitted) :]):
        weights = (None, gradients[class_id], hessians[class_id])
        sums[(class_id,)] += np.concatenate(
            [np.bincount(leaf_idx, w, n_leaves) for w in weights]
        )
