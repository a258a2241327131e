"""Softmax loss. Margins are matrices of shape (n_classes, n_samples)."""

from __future__ import annotations

import numpy as np


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=0, initial=-np.inf))
    return exp_margins / exp_margins.sum(axis=0)


def normalizers(margins: np.ndarray) -> np.ndarray:
    """Return each sample's ``softmax`` denominator, the sum of exp(margin - max margin)."""
    max_margins = margins.max(axis=0, initial=-np.inf)
    return sum(
        (np.exp(row - max_margins) for row in margins), np.zeros(len(max_margins))
    )


def compute_derivatives(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients and hessians from the margins, for every class and sample."""
    return derivatives_from_probabilities(
        softmax(margins), np.arange(len(margins))[:, None] == labels
    )


def derivatives_from_probabilities(
    p: np.ndarray, is_label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss gradient, p - y, and the standard hessian upper bound, 2p(1 - p)."""
    return p - is_label, 2 * p * (1 - p)
