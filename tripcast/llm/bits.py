"""Bitmasks for 64-bit fingerprints, as signed integers to match Spark's long type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

FINGERPRINT_BITS = 64


def make_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with exactly the given bit positions set."""
    unsigned = sum(1 << int(bit) for bit in bits)
    return unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def make_flip_masks(bits: Sequence[int], max_distance: int) -> list[int]:
    """Return every XOR mask that flips at most ``max_distance`` of the given bits."""
    return [
        make_bitmask(subset)
        for k in range(max_distance + 1)
        for subset in combinations(bits, k)
    ]
