"""Bit partitioning and threshold allocation for Hamming search, based on Qin et al. (2018).

Split the bits into m partitions and assign each a threshold of at least -1, with the thresholds
summing to radius - m + 1. By the pigeonhole principle, every neighbour is within the threshold in
at least one partition. This holds for any such allocation, so each fingerprint uses the one with
the lowest estimated cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.llm.batches import sum_arrays
from tripcast.llm.bits import FINGERPRINT_BITS

# Value histograms are built per sub-partition (piece) of at most this many bits.
PIECE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 40


@dataclass(frozen=True)
class Partitioning:
    """Bit partitions with fixed-size summary statistics over all fingerprints.

    ``nearby[partition, piece, value, d]`` is the fraction of fingerprints at Hamming distance
    exactly ``d`` from ``value`` within that piece.
    """

    radius: int
    partitions: list[list[int]]
    fingerprint_count: int
    nearby: np.ndarray

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, radius: int, n_partitions: int | None = None
    ) -> Partitioning:
        """Fit the bit partitions, deriving ``n_partitions`` from the fingerprint count if unset."""
        total = fingerprints.count()
        n_partitions = n_partitions or choose_partition_count(total, radius)
        partitions = group_correlated_bits(
            _compute_bit_correlations(fingerprints, total), n_partitions
        )
        pieces = _pieces(partitions)

        def count_values(sums: np.ndarray, batch: pa.RecordBatch) -> None:
            values = _extract_piece_values(batch[0].to_numpy(), pieces)
            for index in np.ndindex(values.shape[:2]):
                sums[index] += np.bincount(values[index], minlength=2**PIECE_BITS)

        counts = sum_arrays(
            fingerprints, count_values, (n_partitions, len(pieces[0]), 2**PIECE_BITS)
        )
        histograms = np.zeros((*counts.shape, radius + 1))
        histograms[..., 0] = counts / max(1, total)
        for bit in range(PIECE_BITS):
            histograms[..., 1:] += histograms[
                :, :, np.arange(2**PIECE_BITS) ^ (1 << bit), :-1
            ]
        return cls(radius, partitions, total, histograms)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate search costs, indexed by [partition, fingerprint, threshold + 1].

        Assumes a partition's pieces are independent and convolves their distance distributions.
        """
        values = _extract_piece_values(fingerprints, _pieces(self.partitions))
        costs = np.zeros((len(self.partitions), len(fingerprints), self.radius + 2))
        for index, bits in enumerate(self.partitions):
            distance_probs = np.eye(1, self.radius + 1)
            for histogram, piece_values in zip(self.nearby[index], values[index]):
                distance_probs = _convolve(distance_probs, histogram[piece_values])
            n_probes = np.array(
                [
                    float(_hamming_ball_size(len(bits), t))
                    for t in range(self.radius + 1)
                ]
            )
            costs[index, :, 1:] = (
                self.fingerprint_count * distance_probs.cumsum(1)
                + PROBE_COST * n_probes
            )
        return costs

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by [partition, fingerprint]."""
        return find_min_cost_allocation(self.costs(fingerprints)) - 1


def find_min_cost_allocation(costs: np.ndarray) -> np.ndarray:
    """Allocate all units across the partitions at minimum cost using dynamic programming.

    The last axis of ``costs[partition, row, units]`` ranges from zero units to the full budget.
    Returns the allocated units, indexed by [partition, row].
    """
    _, n_rows, n_choices = costs.shape
    min_costs = costs[0]
    backpointers = [np.tile(np.arange(n_choices), (n_rows, 1))]
    for partition_costs in costs[1:]:
        candidates = np.full((n_rows, n_choices, n_choices), np.inf)
        for units in range(n_choices):
            candidates[:, units:, units] = (
                min_costs[:, : n_choices - units] + partition_costs[:, units, None]
            )
        min_costs = candidates.min(axis=2)
        backpointers.append(candidates.argmin(axis=2))
    remaining = np.full(n_rows, n_choices - 1)
    allocation = []
    for best_units in reversed(backpointers):
        allocation.insert(0, best_units[np.arange(n_rows), remaining])
        remaining = remaining - allocation[0]
    return np.array(allocation)


def choose_partition_count(fingerprint_count: int, radius: int) -> int:
    """Return the number of bit partitions with the lowest estimated search cost.

    Larger datasets need fewer, wider partitions to limit random collisions. The count stays below
    the point where every threshold is zero, because such narrow partitions lose selectivity first.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        thresholds = [
            (radius + 1 + index) // n_partitions - 1 for index in range(n_partitions)
        ]
        n_probes = sum(_hamming_ball_size(width, threshold) for threshold in thresholds)
        return n_probes * (PROBE_COST + fingerprint_count / 2**width)

    return min(range(2, max(2, radius) + 1), key=estimate_cost)


def group_correlated_bits(
    correlations: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Greedily build equal-width partitions, seeding each with the most correlated unassigned pair.

    This concentrates skew in a few partitions, which the threshold allocation can then avoid.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(n_partitions, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        partitions.append(group)
    return partitions


def _compute_bit_correlations(fingerprints: DataFrame, total: int) -> np.ndarray:
    def count_bit_pairs(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _to_bit_matrix(batch[0].to_numpy()).astype(float)
        sums += bits.T @ bits

    joint_probs = sum_arrays(
        fingerprints, count_bit_pairs, (FINGERPRINT_BITS,) * 2
    ) / max(1, total)
    means = joint_probs.diagonal()
    std_devs = np.sqrt(means * (1 - means)) + 1e-9
    return (joint_probs - np.outer(means, means)) / np.outer(std_devs, std_devs)


def _pieces(partitions: Sequence[Sequence[int]]) -> list[list[np.ndarray]]:
    n_pieces = math.ceil(max(map(len, partitions)) / PIECE_BITS)
    return [np.array_split(np.array(bits), n_pieces) for bits in partitions]


def _extract_piece_values(
    fingerprints: np.ndarray, pieces: list[list[np.ndarray]]
) -> np.ndarray:
    bits = _to_bit_matrix(fingerprints)
    return np.array(
        [
            [bits[:, p] @ (1 << np.arange(len(p))) for p in partition]
            for partition in pieces
        ]
    )


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    length = right.shape[1]
    result = np.zeros_like(right)
    for distance in range(length):
        result[:, distance:] += left[:, distance, None] * right[:, : length - distance]
    return result


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, distance) for distance in range(threshold + 1))
