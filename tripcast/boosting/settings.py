"""Hyperparameters for gradient boosting."""

from __future__ import annotations

from dataclasses import dataclass

MAX_DEPTH = 12
MAX_BINS = 4096


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters. The defaults are those of the destination model.

    Attributes:
        rounds: Number of boosting rounds. Each round adds one tree per class.
        learning_rate: Shrinkage factor applied to every leaf value.
        max_depth: Maximum number of splits from the root to a leaf.
        min_child_weight: Minimum cover (sum of hessians) in each child of a split.
        subsample: Fraction of rows sampled for each tree.
        colsample: Fraction of features sampled for each tree.
        l2: L2 regularization penalty on leaf values.
        min_split_gain: Gain that a split must exceed.
        max_leaf_step: Cap on a leaf value before the learning rate is applied; 0 disables it.
        seed: Random seed for row and feature sampling.
        max_bins: Maximum bins per numeric feature; splits are only evaluated at bin boundaries.
    """

    rounds: int = 21
    learning_rate: float = 0.3
    max_depth: int = 6
    min_child_weight: float = 20.0
    subsample: float = 0.95
    colsample: float = 1.0
    l2: float = 1.0
    min_split_gain: float = 0.0
    max_leaf_step: float = 0.0
    seed: int = 101
    max_bins: int = 32

    def __post_init__(self) -> None:
        checks = {
            "rounds must be at least 1": self.rounds >= 1,
            f"max_depth must be from 1 to {MAX_DEPTH}": 1
            <= self.max_depth
            <= MAX_DEPTH,
            f"max_bins must be from 2 to {MAX_BINS}": 2 <= self.max_bins <= MAX_BINS,
            "subsample must be above 0 and at most 1": 0 < self.subsample <= 1,
            "colsample must be above 0 and at most 1": 0 < self.colsample <= 1,
            "learning_rate must be positive": self.learning_rate > 0,
            "l2 must be positive": self.l2 > 0,
        }
        for name in ("min_child_weight", "min_split_gain", "max_leaf_step", "seed"):
            checks[f"{name} must not be negative"] = getattr(self, name) >= 0
        errors = [message for message, passed in checks.items() if not passed]
        if errors:
            raise ValueError("; ".join(errors))
