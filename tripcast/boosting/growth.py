"""Find a tree's splits from aggregated histograms, one level at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripcast.boosting.binning import Bins, BinTest, SplitCandidate
from tripcast.boosting.histograms import FIXED_POINT_SCALE
from tripcast.boosting.settings import BoostSettings

# Smaller gains are rounding noise.
MIN_GAIN = 1e-6

FloatOrArray = float | np.ndarray


class Node(NamedTuple):
    """A split or a leaf. The root is node 1, and the children of n are 2n (left) and 2n + 1."""

    round_no: int
    class_id: int
    node_no: int
    cover: float
    leaf_value: float | None = None
    feature: int | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    gain: float | None = None


class SplitResult(NamedTuple):
    """A node and its children if both are leaves, its test if any, and the child to aggregate."""

    nodes: list[Node]
    test: BinTest | None = None
    wanted: int | None = None


class SplitSearch:
    """Scores every candidate split of a node from its histogram.

    A histogram holds gradient and Hessian sums times ``FIXED_POINT_SCALE``, indexed by limb, bin
    and derivative. The last bin holds the node totals; each column's most frequent bin is empty.
    """

    def __init__(self, bins: Bins, settings: BoostSettings):
        self.settings = settings
        # Store as arrays, because this object is serialized to the executors on every pass.
        candidates = list(bins.candidates())
        self._features = np.array([c.feature for c in candidates], np.int32)
        self._thresholds = np.array([c.threshold for c in candidates], float)
        self._tests = np.array([c.test for c in candidates], np.int32).reshape(-1, 4)
        self._starts = bins.starts.astype(np.int32)
        self._fullest = bins.fullest
        columns, first, last, _ = self._tests.T
        self._before, self._last = self._starts[columns] + [first - 1, last]

    def draw_candidates(self, rng: np.random.Generator) -> np.ndarray:
        """Sample the features for one tree and return a mask of their candidate splits."""
        features = np.unique(self._features)
        sample_size = max(1, round(self.settings.colsample * len(features)))
        return np.isin(self._features, rng.permutation(features)[:sample_size])

    def totals(self, histogram: np.ndarray) -> tuple[float, float]:
        """Return the node's gradient sum and cover (Hessian sum)."""
        gradient, cover = (histogram[:, -1].sum(axis=0) / FIXED_POINT_SCALE).tolist()
        return gradient, cover

    def leaf_value(self, gradient: float, cover: float) -> float:
        """Return the value that a leaf with these sums adds to the margin."""
        return float(self.settings.learning_rate * self._step(gradient, cover))

    def best(
        self, histogram: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[SplitCandidate, float, tuple[float, float]] | None:
        """Return the best split (first on ties), its gain and the left child's totals, or None."""
        gradient, cover = self.totals(histogram)
        limbs = histogram.transpose(2, 0, 1).copy()
        sums = limbs[..., :-1]
        node_totals = limbs[..., -1:]
        sums[..., self._fullest] = node_totals - np.add.reduceat(
            sums, self._starts, axis=2
        )
        # Subtract the total at each column's first bin to keep the prefix sums small and exact.
        sums[..., self._starts] -= node_totals
        prefix_sums = sums.cumsum(axis=2)

        def sum_bin_ranges(derivative: int, indices: np.ndarray | slice) -> np.ndarray:
            prefix = prefix_sums[derivative]
            high, low = prefix.take(self._last[indices], axis=1) - prefix.take(
                self._before[indices], axis=1
            )
            return (high + low) / FIXED_POINT_SCALE

        covers = sum_bin_ranges(1, slice(None))
        min_cover = max(self.settings.min_child_weight, 1 / FIXED_POINT_SCALE)
        eligible = np.flatnonzero(
            candidate_mask & (covers >= min_cover) & (cover - covers >= min_cover)
        )
        if not len(eligible):
            return None
        g = sum_bin_ranges(0, eligible)
        h = covers[eligible]
        scores = self._score(g, h) + self._score(gradient - g, cover - h)
        best_index = scores.argmax()
        gain = float(scores[best_index] - self._score(gradient, cover)) / 2
        if gain <= max(self.settings.min_split_gain, MIN_GAIN):
            return None
        candidate = self._candidate(eligible[best_index])
        inside = float(g[best_index]), float(h[best_index])
        outside = gradient - inside[0], cover - inside[1]
        *_, missing_left = candidate.test
        return candidate, gain, outside if missing_left else inside

    def _candidate(self, index: int) -> SplitCandidate:
        column, first, last, missing_left = self._tests[index].tolist()
        test = column, first, last, bool(missing_left)
        return SplitCandidate(
            int(self._features[index]), float(self._thresholds[index]), test
        )

    def _step(self, gradient: FloatOrArray, cover: FloatOrArray) -> FloatOrArray:
        step = -gradient / (cover + self.settings.l2)
        max_step = self.settings.max_leaf_step
        return np.clip(step, -max_step, max_step) if max_step else step

    def _score(self, gradient: FloatOrArray, cover: FloatOrArray) -> FloatOrArray:
        """Return twice the loss reduction of a leaf with these sums."""
        if not self.settings.max_leaf_step:
            return gradient * gradient / (cover + self.settings.l2)
        step = self._step(gradient, cover)
        return -step * (2 * gradient + step * (cover + self.settings.l2))


class GrowingTree:
    """The tree being built for one class in the current boosting round.

    Uses histogram subtraction: only the sibling with the smaller cover is aggregated from the
    rows. The other's histogram is obtained by subtracting from the parent's.
    """

    def __init__(self, search: SplitSearch, round_no: int, class_id: int):
        rng = np.random.default_rng([search.settings.seed, round_no, class_id])
        self.sample_key = int(rng.integers(2**63))
        self.nodes: list[Node] = []
        self.tests: dict[int, BinTest] = {}
        self.wanted = [1]
        self._search = search
        self._place = (round_no, class_id)
        self._offered = search.draw_candidates(rng)

    def search(
        self, node_no: int, histogram: np.ndarray, parent_histogram: np.ndarray | None
    ) -> list[tuple[SplitResult, np.ndarray]]:
        """Return the split result and histogram for a pending node and its sibling, if any."""
        histograms = {node_no: histogram}
        if node_no > 1:
            histograms[node_no ^ 1] = parent_histogram - histogram
        return [(self._settle(node, hist), hist) for node, hist in histograms.items()]

    def grow(self, results: list[SplitResult]) -> None:
        """Add one level from the ``search`` results of all pending (``wanted``) nodes."""
        self.nodes += [node for result in results for node in result.nodes]
        self.tests |= {
            result.nodes[0].node_no: result.test for result in results if result.test
        }
        self.wanted = [result.wanted for result in results if result.wanted]

    def _settle(self, node_no: int, histogram: np.ndarray) -> SplitResult:
        gradient, cover = self._search.totals(histogram)
        best_split = self._can_split(node_no, cover) and self._search.best(
            histogram, self._offered
        )
        if not best_split:
            return SplitResult([self._leaf(node_no, gradient, cover)])
        candidate, gain, left = best_split
        split = Node(*self._place, node_no, cover, None, *candidate.split, gain)
        children = {
            2 * node_no: left,
            2 * node_no + 1: (gradient - left[0], cover - left[1]),
        }
        smaller_child, larger_child = sorted(
            children, key=lambda child: children[child][1]
        )
        if self._can_split(larger_child, children[larger_child][1]):
            return SplitResult([split], candidate.test, smaller_child)
        leaves = [self._leaf(child, *totals) for child, totals in children.items()]
        return SplitResult([split, *leaves], candidate.test)

    def _can_split(self, node_no: int, cover: float) -> bool:
        settings = self._search.settings
        return (
            node_no < 2**settings.max_depth and cover >= 2 * settings.min_child_weight
        )

    def _leaf(self, node_no: int, gradient: float, cover: float) -> Node:
        return Node(
            *self._place, node_no, cover, self._search.leaf_value(gradient, cover)
        )
