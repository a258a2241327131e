"""Spark SQL expressions for the weighted SimHash of any window of shingles in constant time.

For each of its 64 bits, a fingerprint needs the total weight of the shingles with that bit set.
These counters are bit-packed into a few longs (lanes) that can be summed as ordinary integers,
so a window's counters are the difference of two prefix sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from tripcast.llm.bits import FINGERPRINT_BITS, make_bitmask

# Each counter reserves one bit for the majority test's carry and one to keep the lane positive.
_SPARE_BITS = 2


@dataclass(frozen=True)
class PackedCounters:
    """Packed ``width``-bit counters; lane ``i`` counts bits i, i + width, i + 2 * width, ..."""

    width: int

    @classmethod
    def holding(cls, total_weight: int) -> PackedCounters:
        """Return the layout with the fewest lanes whose counters can hold ``total_weight``."""
        for width in (16, 32):
            if total_weight < 2 ** (width - _SPARE_BITS):
                return cls(width)
        raise ValueError(f"a weight of {total_weight} is too much for one fingerprint")

    def terms(self) -> dict[str, str]:
        """Map each lane name to the SQL for a row's increment, from ``shingle`` and ``weight``."""
        return {
            f"lane{i}": f"(shiftrightunsigned(shingle, {i}) & {self._ones}) * weight"
            for i in range(self.width)
        }

    def fingerprint(self) -> str:
        """Return SQL that computes the fingerprint from the summed lane and ``weight`` columns.

        A bias is added so that a counter carries into its spare bit if and only if it exceeds
        half the total weight.
        """
        carry_bit = self.width - _SPARE_BITS
        bias = f"({2**carry_bit - 1} - shiftright(weight, 1)) * {self._ones}"
        majority_exprs = [
            f"shiftleft(shiftright(lane{i} + {bias}, {carry_bit}) & {self._ones}, {i})"
            for i in range(self.width)
        ]
        # Combine as a balanced tree, because planning time doubles with each chained operator.
        while len(majority_exprs) > 1:
            majority_exprs = [
                f"({a} | {b})"
                for a, b in zip(majority_exprs[::2], majority_exprs[1::2])
            ]
        # Make the result non-nullable so that a join does not re-evaluate it for a null check.
        return f"coalesce({majority_exprs[0]}, 0L)"

    @property
    def _ones(self) -> str:
        return f"{make_bitmask(range(0, FINGERPRINT_BITS, self.width))}L"
