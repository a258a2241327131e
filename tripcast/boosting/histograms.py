"""Executor-side block operations: accumulate gradient histograms and update margins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tripcast.boosting.binning import BinTest, JaggedEntries
from tripcast.boosting.blocks import SumsByKey
from tripcast.boosting.softmax import derivatives_from_probabilities, normalizers

# Derivatives are rounded to multiples of 1 / FIXED_POINT_SCALE, regardless of row count, so their
# sums are order-independent. A double holds the exact sum for up to twice a task's row limit.
FIXED_POINT_SCALE = 2.0**32
MAX_ROWS_PER_TASK = 2**20


class Block(NamedTuple):
    """A batch of rows, ordered to match ``layers``, which holds the fields of a ``JaggedEntries``.

    Each fit on these rows has (class, row) ``margins`` and softmax ``normalizers``, which are
    reused across all levels of a round.
    """

    labels: np.ndarray
    id_hashes: np.ndarray
    layers: tuple
    margins: dict[int, np.ndarray]
    normalizers: dict[int, np.ndarray]

    def with_margins(self, margins: dict[int, np.ndarray]) -> Block:
        """Return a copy with the given margins and recomputed normalizers."""
        new_normalizers = {
            fit_id: normalizers(values) for fit_id, values in margins.items()
        }
        return self._replace(margins=margins, normalizers=new_normalizers)


class HistogramRequest(NamedTuple):
    """The histograms to compute for one fit in the next pass.

    ``tests`` holds each class's splits so far, by node number, and ``nodes`` its pending nodes.
    ``sample_keys`` holds one row sampling seed per class.
    """

    tests: Sequence[Mapping[int, BinTest]]
    nodes: Sequence[Sequence[int]]
    sample_keys: Sequence[int]
    subsample: float
    bin_count: int


class BinnedTree(NamedTuple):
    """A completed tree, with its splits and leaf values keyed by node number."""

    class_id: int
    tests: Mapping[int, BinTest]
    leaves: Mapping[int, float]


def add_block(
    requests: Mapping[int, HistogramRequest],
    measure: bool,
    sums: SumsByKey,
    fields: tuple,
) -> None:
    """Accumulate a block into the requested histograms and, if ``measure``, its fits' metrics."""
    block = Block(*fields)
    has_splits = any(
        any(requests[fit_id].tests) for fit_id in block.margins if fit_id in requests
    )
    bins = (
        JaggedEntries(*block.layers).bins()
        if has_splits
        else np.empty((0, len(block.labels)))
    )
    for fit_id in block.margins:
        if fit_id in requests:
            _accumulate_derivatives(requests[fit_id], sums, block, bins, fit_id)
        if measure:
            _accumulate_metrics(sums, block, fit_id)


def add_trees(trees: Mapping[int, Sequence[BinnedTree]], fields: tuple) -> Block:
    """Return the block with the new trees' leaf values added to each fit's margins."""
    block = Block(*fields)
    bins = JaggedEntries(*block.layers).bins()
    margins = {
        fit_id: fit_margins.copy() for fit_id, fit_margins in block.margins.items()
    }
    for fit_id, fit_margins in margins.items():
        for tree in trees.get(fit_id, ()):
            values = np.array([0.0, *tree.leaves.values()])
            fit_margins[tree.class_id] += values.take(
                _route_rows_to_nodes(bins, tree.tests, list(tree.leaves))
            )
    return block.with_margins(margins)


def in_sample(id_hashes: np.ndarray, seed: int, fraction: float) -> np.ndarray:
    """Return a sample mask by hashing row ids with ``seed`` (SplitMix64), stable across retries."""
    mixed = id_hashes + np.uint64(seed)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> 32) < round(fraction * 2**32)


def _accumulate_derivatives(
    request: HistogramRequest,
    sums: SumsByKey,
    block: Block,
    bins: np.ndarray,
    fit_id: int,
) -> None:
    """Sum gradients and Hessians by bin for each (fit, class, node), with the node totals last."""
    entries = JaggedEntries(*block.layers)
    margins = block.margins[fit_id]
    max_margins = margins.max(axis=0)
    for class_id, nodes in enumerate(request.nodes):
        if not nodes:
            continue
        node_indices = _route_rows_to_nodes(bins, request.tests[class_id], nodes)
        rows = np.flatnonzero(node_indices > 0)
        exp_margins = np.exp(margins[class_id].take(rows) - max_margins.take(rows))
        pairs = _compute_gradient_pairs(
            request,
            block,
            class_id,
            exp_margins / block.normalizers[fit_id].take(rows),
            rows,
        )
        histograms = np.zeros((len(nodes), request.bin_count + 1), complex)
        _scatter_add(histograms, entries, rows, node_indices[rows] - 1, pairs)
        for node, histogram in zip(nodes, histograms):
            sums[fit_id, class_id, node] += histogram


def _compute_gradient_pairs(
    request: HistogramRequest,
    block: Block,
    class_id: int,
    probabilities: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return fixed-point (gradient, Hessian) pairs for ``rows``, 0 outside the tree's sample.

    Each pair is packed into a complex number so both values are summed in one operation.
    """
    gradients, hessians = derivatives_from_probabilities(
        probabilities, block.labels.take(rows) == class_id
    )
    is_sampled = in_sample(
        block.id_hashes.take(rows), request.sample_keys[class_id], request.subsample
    )
    scale = is_sampled * FIXED_POINT_SCALE
    pairs = np.empty(len(rows), complex)
    pairs.real, pairs.imag = np.rint(gradients * scale), np.rint(hessians * scale)
    return pairs


def _accumulate_metrics(sums: SumsByKey, block: Block, fit_id: int) -> None:
    """Accumulate a fit's total log loss, followed by its row counts by rank of the true class.

    Rank 0 counts labels unseen in training, which do not contribute to the loss.
    """
    known_rows = np.flatnonzero(block.labels >= 0)
    labels = block.labels[known_rows]
    margins = block.margins[fit_id].take(known_rows, axis=1)
    label_margins = margins[labels, np.arange(len(known_rows))]
    is_earlier_class = np.arange(len(margins))[:, None] < labels
    outranks_label = (margins > label_margins) | (
        (margins == label_margins) & is_earlier_class
    )
    by_rank = np.bincount(outranks_label.sum(axis=0) + 1, minlength=len(margins) + 1)
    by_rank[0] = len(block.labels) - len(known_rows)
    exp_margins = np.exp(label_margins - margins.max(axis=0, initial=-np.inf))
    loss = -np.log(exp_margins / block.normalizers[fit_id][known_rows]).sum()
    sums[(fit_id,)] += np.array([loss, *by_rank])


def _route_rows_to_nodes(
    bins: np.ndarray, tests: Mapping[int, BinTest], nodes: Sequence[int]
) -> np.ndarray:
    """Return the 1-based index in ``nodes`` of the node each row reaches, or 0 for none.

    No node in ``nodes`` may be a descendant of another. The children of node n are 2n and 2n + 1.
    """
    index_type = np.min_scalar_type(len(nodes)).type
    routes = {node: index_type(index) for index, node in enumerate(nodes, start=1)}
    for node, (column, first, last, missing_left) in sorted(
        tests.items(), reverse=True
    ):
        if 2 * node in routes or 2 * node + 1 in routes:
            left = routes.pop(2 * node, index_type(0))
            right = routes.pop(2 * node + 1, index_type(0))
            inside, outside = (right, left) if missing_left else (left, right)
            # Bins are unsigned, so those below the range wrap around to above it.
            is_inside = bins[column] - first <= bins.dtype.type(last - first)
            # Branchless equivalent of np.where.
            routes[node] = outside ^ ((inside ^ outside) * is_inside.view(np.uint8))
    return np.broadcast_to(routes[1], bins.shape[1])


def _scatter_add(
    histograms: np.ndarray,
    entries: JaggedEntries,
    rows: np.ndarray,
    targets: np.ndarray,
    pairs: np.ndarray,
) -> None:
    """Add ``pairs`` to the histograms indexed by ``targets``. ``rows`` must be sorted ascending."""
    flat = histograms.reshape(-1)
    offsets = targets.astype(np.min_scalar_type(len(flat))) * histograms.shape[1]
    all_rows_in_one_node = len(histograms) == 1 and len(rows) == len(entries.has_gaps)
    counts = rows.searchsorted(list(map(len, entries.places)))
    for layer, count in zip(entries.places, counts[counts > 0].tolist()):
        indices = (
            layer
            if all_rows_in_one_node
            else layer.take(rows[:count]) + offsets[:count]
        )
        np.add.at(flat, indices.astype(np.intp), pairs[:count])
    totals = np.zeros(2 * len(histograms), complex)
    np.add.at(totals, 2 * targets.astype(np.intp) + entries.has_gaps.take(rows), pairs)
    histograms[:, entries.gaps] += totals[1::2, None]
    histograms[:, -1] += totals[::2] + totals[1::2]
