"""Merge partial histograms and find splits on the executors.

Each tree is assigned to one partition, where its histograms are merged and searched. Histograms of
split nodes stay cached there for the next level. Only the new nodes are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from operator import itemgetter

import numpy as np
from pyspark import RDD

from tripcast.boosting.blocks import SumsByKey, split_into_limbs
from tripcast.boosting.growth import GrowingTree, Node, SplitResult, SplitSearch

# Record types: a task's partial sums, a parent histogram, new nodes, and a task's metric sums.
_PART, _PARENT, _NODES, _QUALITY = range(4)

Key = tuple[int, ...]
Record = tuple[Key, tuple[int, object]]


class LevelwiseGrower:
    """Grows the trees of all fits level by level, across ``num_partitions`` partitions.

    With 0 partitions, one task both aggregates and searches, avoiding a shuffle for small datasets.
    """

    def __init__(self, searches: Sequence[SplitSearch], num_partitions: int):
        self._searches = searches
        self._partitions = num_partitions
        self._above: list[RDD] = []
        self._current: list[RDD] = []

    def settle(
        self, partials: RDD, round_no: int
    ) -> tuple[dict[Key, list[SplitResult]], SumsByKey]:
        """Run one pass; return split results by pending (fit, class, node), and the metric sums."""
        search = partial(_search, self._searches, round_no)
        records = self._with_parents(partials.map(_to_partial_record))
        self._current.append(
            records.mapPartitions(search, preservesPartitioning=True).cache()
        )
        results = self._current[-1].filter(_is_result).collect()
        sums: SumsByKey = defaultdict(float)
        for key, (_, value) in sorted(
            record for record in results if record[1][0] == _QUALITY
        ):
            sums[key] += split_into_limbs(np.frombuffer(value))
        nodes = [
            (key, _deserialize_split_results(value))
            for key, (kind, value) in results
            if kind == _NODES
        ]
        return dict(sorted(nodes, key=itemgetter(0))), sums

    def descend(self) -> None:
        """Advance one level: unpersist the parent histograms and promote the current ones."""
        for rdd in self._above:
            rdd.unpersist()
        self._above, self._current = self._current, []

    def clear(self) -> None:
        """Unpersist all histograms, so that the next level starts at the roots."""
        self.descend()
        self.descend()

    def _with_parents(self, partials: RDD) -> RDD:
        """Union the partial sums with the parent level, keeping each tree in one partition."""
        if not self._partitions:
            return reduce(RDD.union, self._above, partials).coalesce(1)
        partials = partials.partitionBy(self._partitions, _tree_number)
        # The parents are already co-partitioned with the partial sums, so they are not shuffled.
        return reduce(RDD.union, self._above, partials).partitionBy(
            self._partitions, _tree_number
        )


def _search(
    searches: Sequence[SplitSearch], round_no: int, records: Iterable[Record]
) -> Iterator[Record]:
    """Merge partial histograms and find splits. Parents are keyed by the child to be aggregated."""
    histograms: SumsByKey = defaultdict(float)
    parents = {}
    for key, (kind, value) in records:
        if kind == _PARENT:
            parents[key] = value
        elif kind == _PART and len(key) == 1:
            yield key, (_QUALITY, value)
        elif kind == _PART:
            histograms[key] += split_into_limbs(np.frombuffer(value))
    get_tree = cache(
        lambda fit_id, class_id: GrowingTree(searches[fit_id], round_no, class_id)
    )
    for key, histogram in histograms.items():
        *tree_key, node_no = key
        results = get_tree(*tree_key).search(
            node_no, histogram.reshape(2, -1, 2), parents.get(key)
        )
        yield key, (_NODES, [_serialize_split_results(result) for result, _ in results])
        for result, node_histogram in results:
            if result.wanted:
                yield (*tree_key, result.wanted), (_PARENT, node_histogram)


def _to_partial_record(part: tuple[Key, bytes]) -> Record:
    key, sums = part
    return key, (_PART, sums)


def _serialize_split_results(result: SplitResult) -> tuple:
    """Convert to plain tuples to avoid pickling the named tuple's class with every batch."""
    return list(map(tuple, result.nodes)), result.test, result.wanted


def _deserialize_split_results(serialized: Iterable[tuple]) -> list[SplitResult]:
    return [
        SplitResult([Node(*node) for node in nodes], *rest)
        for nodes, *rest in serialized
    ]


def _is_result(record: Record) -> bool:
    return record[1][0] != _PARENT


def _tree_number(key: Key) -> int:
    return sum(key[:2])
