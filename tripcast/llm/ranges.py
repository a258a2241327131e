"""Balanced range partitioning with explicit boundaries.

``repartitionByRange`` does not expose its boundaries, which sweep-line algorithms need in order
to replicate an interval to every range it overlaps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.operators.skew import get_shuffle_partitions

SAMPLED_KEYS_PER_RANGE = 50


@dataclass(frozen=True)
class KeyRanges:
    """Range partition boundaries for a sortable key.

    ``cuts[i]`` is the exclusive upper bound of range ``i``; the last range has no upper bound.
    """

    cuts: tuple

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> KeyRanges:
        """Build at most one range per shuffle partition. Sampling affects only their balance."""
        max_ranges = get_shuffle_partitions(df)
        keys = df.select(key.alias("key")).filter("key IS NOT NULL")
        fraction = min(1.0, SAMPLED_KEYS_PER_RANGE * max_ranges / max(1, keys.count()))
        sample = [row.key for row in keys.sample(fraction, seed=0).distinct().collect()]
        step = max(1, math.ceil(len(sample) / max_ranges))
        return cls(tuple(sorted(sample)[step::step]))

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self, key: Column) -> Column:
        """Return the range index of ``key`` using binary search. Null keys map to range 0."""
        if not self.cuts:
            return F.lit(0)
        bounds = F.array(*map(F.lit, self.cuts))
        strides = F.lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(F.get(bounds, next_index - 1) <= key, next_index).otherwise(
                index
            )

        return F.aggregate(strides, F.lit(0), advance)
