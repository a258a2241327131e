"""Score rows with a tree ensemble. The trees are sent to the executors, so no shuffle is needed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcast.boosting.blocks import as_matrix
from tripcast.boosting.softmax import softmax
from tripcast.functions.columns import named

MAX_NODES = 1_000_000
INPUTS_COLUMN = "inputs"


class Split(NamedTuple):
    """A split node, with child ids for values below the threshold, at or above it, and missing."""

    feature: Hashable
    threshold: float
    below: int
    not_below: int
    missing: int


class Tree(NamedTuple):
    """A decision tree: splits keyed by node id (parents first), plus leaf ids and values."""

    round_no: int
    class_id: int
    root: int
    splits: dict[int, Split]
    leaf_ids: list[int]
    leaf_values: np.ndarray


@dataclass(frozen=True)
class Forest:
    """Trees ordered by boosting round and class. A class's margin sums its trees' leaf values.

    Rows to be scored hold the values of ``features``, in order, in the array column ``inputs``.
    """

    classes: tuple[str, ...]
    features: tuple[Hashable, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_nodes(cls, nodes: Iterable[tuple[int, str, int, Split | float]]) -> Forest:
        """Build a forest from (round_no, class, node id, split or leaf value) rows in any order."""
        nodes_by_tree = defaultdict(dict)
        features = set()
        for round_no, label, node_id, node in nodes:
            nodes_by_tree[round_no, label][node_id] = node
            if isinstance(node, Split):
                features.add(node.feature)
        classes = sorted({label for _, label in nodes_by_tree})
        trees = [
            _build_tree(round_no, classes.index(label), nodes_by_tree[round_no, label])
            for round_no, label in sorted(nodes_by_tree)
        ]
        return cls(tuple(classes), tuple(sorted(features)), tuple(trees))

    @property
    def rounds(self) -> list[int]:
        """The boosting round numbers, in ascending order."""
        return sorted({tree.round_no for tree in self.trees})

    def select_inputs(
        self,
        rows: DataFrame,
        feature_to_column: Callable[[Hashable], Column],
        keep: Sequence[str],
    ) -> DataFrame:
        """Select the ``keep`` columns and ``inputs``, computing only the features the trees use."""
        inputs = F.array(*map(feature_to_column, self.features)).cast("array<double>")
        return rows.select(*map(named, keep), inputs.alias(INPUTS_COLUMN))

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``inputs`` with ``margins`` and ``probabilities``, in ``classes`` order."""

        def compute_scores(values: np.ndarray) -> list[np.ndarray]:
            margins = np.zeros((len(self.classes), values.shape[1]))
            for tree, leaves in self.reached_leaves(values):
                margins[tree.class_id] += tree.leaf_values[leaves]
            return [margins, softmax(margins)]

        return map_inputs(
            rows, compute_scores, "margins array<double>, probabilities array<double>"
        )

    def leaders_by_round(self, rows: DataFrame) -> DataFrame:
        """Replace ``inputs`` with ``leaders``: the top class's index after each of ``rounds``."""

        def compute_top_classes(values: np.ndarray) -> list[np.ndarray]:
            margins = np.zeros((len(self.classes), values.shape[1]))
            top_classes = np.zeros((len(self.rounds), values.shape[1]), np.int32)
            by_round = groupby(
                self.reached_leaves(values), lambda pair: pair[0].round_no
            )
            for round_index, (_, tree_leaves) in enumerate(by_round):
                for tree, leaves in tree_leaves:
                    margins[tree.class_id] += tree.leaf_values[leaves]
                top_classes[round_index] = margins.argmax(axis=0)
            return [top_classes]

        return map_inputs(rows, compute_top_classes, "leaders array<int>")

    def reached_leaves(self, values: np.ndarray) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each tree with the leaf index reached by each sample (column) in ``values``."""
        columns = dict(zip(self.features, zip(values, np.isnan(values))))
        for tree in self.trees:
            masks = {tree.root: np.ones(values.shape[1], bool)}
            for node_id, split in tree.splits.items():
                in_node, (value, is_missing) = (
                    masks.pop(node_id),
                    columns[split.feature],
                )
                below = in_node & (value < split.threshold)
                missing = in_node & is_missing
                for child, mask in zip(
                    split[2:], (below, in_node ^ below ^ missing, missing)
                ):
                    masks[child] = masks[child] | mask if child in masks else mask
            leaves = np.zeros(values.shape[1], np.min_scalar_type(len(tree.leaf_ids)))
            for leaf_index, leaf_id in enumerate(tree.leaf_ids):
                leaves += masks[leaf_id].view(np.uint8) * leaves.dtype.type(leaf_index)
            yield tree, leaves


def collect_nodes(nodes: DataFrame) -> list[dict]:
    """Collect a model's node table as dicts, checking that it is small enough to send to tasks."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise ValueError(f"a model may have at most {MAX_NODES} nodes")
    return table.to_pylist()


def _build_tree(round_no: int, class_id: int, nodes: dict[int, Split | float]) -> Tree:
    children = {
        i: set(node[2:]) for i, node in nodes.items() if isinstance(node, Split)
    }
    child_ids = [child for ids in children.values() for child in ids]
    order = sorted(nodes.keys() - child_ids)
    if len(order) != 1 or sorted(order + child_ids) != sorted(nodes):
        raise ValueError(
            f"the nodes of round {round_no}, class {class_id} do not form one tree"
        )
    for node_id in order:
        order.extend(sorted(children.get(node_id, ())))
    splits = {i: nodes[i] for i in order if i in children}
    leaf_ids = [i for i in order if i not in children]
    leaf_values = np.array([nodes[i] for i in leaf_ids], float)
    return Tree(round_no, class_id, order[0], splits, leaf_ids, leaf_values)


def map_inputs(
    rows: DataFrame, compute: Callable[[np.ndarray], list[np.ndarray]], output_ddl: str
) -> DataFrame:
    """Replace ``inputs`` with the ``output_ddl`` array columns, from (value, row) matrices."""
    passthrough_fields = [field for field in rows.schema if field.name != INPUTS_COLUMN]
    output_schema = StructType.fromDDL(output_ddl)
    output_names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for name, matrix in zip(
                output_names, compute(as_matrix(batch[INPUTS_COLUMN]))
            ):
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(matrix)
                list_array = pa.ListArray.from_arrays(offsets, matrix.T.ravel())
                batch = batch.append_column(name, list_array)
            yield batch.drop_columns(INPUTS_COLUMN)

    return rows.mapInArrow(
        process_batches, StructType([*passthrough_fields, *output_schema])
    )
