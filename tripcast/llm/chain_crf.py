"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights of all items labelled true, plus a
transition weight for each pair of adjacent labels, which depends on the edge type between them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """An input sequence, holding the features and incoming edge type of each item."""

    features: list[list[str]]
    edges: list[int]


@dataclass(frozen=True)
class ChainCrf:
    """A trained CRF. ``transitions`` is indexed by edge type, previous label and next label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        edge_kinds: int,
        penalty: float = 0.5,
        iterations: int = 100,
    ) -> ChainCrf:
        """Fit by maximum likelihood with the L2 regularization term ``penalty * ||w||^2 / 2``."""
        nll = NegativeLogLikelihood(chains, labels, edge_kinds)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = nll.loss_and_gradient(parameters)
            return (
                loss + penalty * (parameters @ parameters) / 2,
                gradient + penalty * parameters,
            )

        initial = np.zeros(len(nll.names) + 4 * edge_kinds)
        weights, transitions = nll.split(
            _minimize_lbfgs(objective, initial, iterations)
        )
        return cls(dict(zip(nll.names, weights.tolist())), transitions.tolist())

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to false."""
        margin, backpointers = 0.0, []
        for i, (features, edge) in enumerate(zip(*chain)):
            from_false, from_true = self.transitions[edge] if i else ((0, 0), (0, 0))
            backpointers.append([margin + from_true[y] > from_false[y] for y in (0, 1)])
            false_score, true_score = (
                max(from_false[y], margin + from_true[y]) for y in (0, 1)
            )
            # Only the score margin between the best paths ending in true and in false matters.
            margin = (
                true_score
                - false_score
                + sum(map(self.weights.get, features, repeat(0.0)))
            )
        labels = [margin > 0] * bool(backpointers)
        for backpointer in reversed(backpointers[1:]):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class NegativeLogLikelihood:
    """The negative log-likelihood of labelled chains, vectorized across chains."""

    def __init__(
        self, chains: Sequence[Chain], labels: Sequence[Sequence[bool]], edge_kinds: int
    ):
        items = [features for chain in chains for features in chain.features]
        self.names = sorted({name for features in items for name in features})
        indices = {name: i for i, name in enumerate(self.names)}
        self._feature = np.array(
            [indices[name] for item in items for name in sorted(item)], int
        )
        self._item = np.arange(len(items)).repeat([len(features) for features in items])
        self._edge = np.array([edge for chain in chains for edge in chain.edges], int)
        self._label = np.array(
            [label for chain_labels in labels for label in chain_labels], int
        )
        self._edge_kinds = edge_kinds
        pos = np.array([i for chain in chains for i in range(len(chain.edges))], int)
        self._linked = np.flatnonzero(pos)
        self._steps = np.split(
            np.argsort(pos, kind="stable"), np.bincount(pos).cumsum()
        )[1:-1]

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a flat parameter vector into feature weights and transition weights."""
        weights, transitions = np.split(parameters, [len(self.names)])
        return weights, transitions.reshape(self._edge_kinds, 2, 2)

    def loss_and_gradient(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and gradient with the forward-backward algorithm in log space."""
        weights, transitions = self.split(parameters)
        labels, linked = self._label, self._linked
        emissions = np.zeros((len(labels), 2))
        emissions[:, 1] = np.bincount(self._item, weights[self._feature], len(labels))
        scores = transitions[self._edge] + emissions[:, None, :]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._steps:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1, :, None] + scores[idx], axis=1
            )
        for idx in reversed(self._steps):
            backward[idx - 1] = np.logaddexp.reduce(
                scores[idx] + backward[idx, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)

        gold = self._edge[linked], labels[linked - 1], labels[linked]
        loss = (
            np.delete(log_z, linked).sum()
            - emissions[:, 1] @ labels
            - transitions[gold].sum()
        )
        residuals = np.exp(forward[:, 1] + backward[:, 1] - log_z) - labels
        pair_scores = (
            forward[linked - 1, :, None] + scores[linked] + backward[linked, None, :]
        )
        transition_grad = np.zeros_like(transitions)
        np.add.at(
            transition_grad, gold[0], np.exp(pair_scores - log_z[linked, None, None])
        )
        np.add.at(transition_grad, gold, -1.0)
        feature_grad = np.bincount(self._feature, residuals[self._item], len(weights))
        return loss, np.concatenate([feature_grad, transition_grad.ravel()])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (slope := gradient @ direction) < -1e-6:
            new_loss, new_gradient = objective(point + direction)
            if new_loss <= loss + 1e-4 * slope:
                break
            direction = direction / 4
        else:
            break
        history.append((direction, new_gradient - gradient))
        point = point + direction
        loss = new_loss
        gradient = new_gradient
    return point
