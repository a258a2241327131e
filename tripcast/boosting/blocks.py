"""Rows packed into blocks of arrays, for iterative jobs that scan the same data many times.

A block is a tuple of arrays built from one or more Arrow batches. Blocks are cached as an RDD,
whose bytes reach Python without conversion; a cached DataFrame would convert them to rows and then
to Arrow on every pass. Blocks stay on the executors; only bounded-size aggregates are transferred.
"""

from __future__ import annotations

import gc
import io
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from tripcast.sources.files import checkpoint

UPDATES_PER_CHECKPOINT = 5
MERGE_FAN_IN = 64
COLLECT_BYTES = 64 * 2**20
LIMB_BASE = 2.0**26
GC_FREEZE_THRESHOLD = 25_000

# Cache blocks in small chunks: the JVM rounds large arrays up to whole heap regions, and Spark does
# not account for that overhead.
PIECE_BYTES = 200_000

SumsByKey = dict[tuple[int, ...], np.ndarray]

_CHUNK_SCHEMA = StructType().add("piece", BinaryType())


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one column per list; nulls become NaN."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(list_array), len(values) // len(list_array)).T
    )


def split_into_limbs(values: np.ndarray) -> np.ndarray:
    """Split ``values`` into a high limb (a multiple of ``LIMB_BASE``) and the remainder."""
    high_limb = np.trunc(values * (1 / LIMB_BASE)) * LIMB_BASE
    return np.array([high_limb, values - high_limb])


def pack(
    rows: DataFrame, make_block: Callable[..., tuple], batch_count: int = 1
) -> DataFrame:
    """Pack ``rows`` into a DataFrame of serialized block chunks.

    Each block is built by ``make_block(*batches)`` from up to ``batch_count`` Arrow batches.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = (batch for batch in batches if batch.num_rows)
        while batch_group := list(islice(non_empty_batches, batch_count)):
            for chunk in _serialize_block(make_block(*batch_group)):
                yield pa.record_batch({"piece": [chunk]})

    return rows.mapInArrow(pack_partition, _CHUNK_SCHEMA)


class CachedBlocks:
    """A cache of the blocks produced by ``pack``. Use as a context manager to unpersist on exit.

    A lost cache partition is recomputed from the last checkpoint.
    """

    def __init__(self, packed_df: DataFrame):
        self._spark = packed_df.sparkSession
        self._pieces = _checkpoint_to_rdd(packed_df).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self.tasks = self._pieces.getNumPartitions()
        self._outdated: list[RDD] = []
        self._updates = 0

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pieces.unpersist()
        self._free_outdated()

    def update(self, transform: Callable[[tuple], tuple]) -> None:
        """Replace each block with ``transform(block)``, evaluated lazily on the next pass."""
        chunks = (
            self._pieces.mapPartitions(_deserialize_blocks)
            .map(transform)
            .flatMap(_serialize_block)
        )
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            rows = chunks.map(lambda chunk: (chunk,))
            chunks = _checkpoint_to_rdd(
                self._spark.createDataFrame(rows, _CHUNK_SCHEMA)
            )
        self._outdated.append(self._pieces)
        self._pieces = chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def sum(
        self, accumulate: Callable[[SumsByKey, tuple], None], task_bytes: int
    ) -> SumsByKey:
        """Sum float arrays by key, calling ``accumulate(sums, block)`` for each block.

        ``task_bytes`` is an upper bound on the size of one task's sums across all keys. Partial
        sums are tree-aggregated in shuffles, ``MERGE_FAN_IN`` per group, until small enough to
        collect. Each result has two rows that add up to the total: a multiple of ``LIMB_BASE`` and
        the remainder. Integers that are exact within each task thus stay exact over millions of
        tasks.
        """
        with self.task_sums(accumulate) as partials:
            copies, parts = self.tasks, partials.mapPartitionsWithIndex(_key_by_source)
            while copies > 1 and copies * task_bytes > COLLECT_BYTES:
                copies = math.ceil(copies / MERGE_FAN_IN)
                parts = (
                    parts.map(partial(_rekey_partial_sum, copies))
                    .groupByKey()
                    .mapValues(_total)
                )
            partials_by_key = defaultdict(list)
            for (key, _), values in parts.collect():
                partials_by_key[key].append(values)
            return {
                key: _total(key_partials)
                for key, key_partials in partials_by_key.items()
            }

    @contextmanager
    def task_sums(
        self, accumulate: Callable[[SumsByKey, tuple], None]
    ) -> Iterator[RDD]:
        """Yield an RDD of per-partition (key, serialized sums) pairs, computed in one pass.

        Consume the RDD inside the ``with`` block.
        """

        def sum_partition(pieces: Iterable[bytes]) -> Iterator[tuple]:
            sums: SumsByKey = defaultdict(float)
            for block in _deserialize_blocks(pieces):
                accumulate(sums, block)
            return ((key, values.tobytes()) for key, values in sums.items())

        yield self._pieces.mapPartitions(sum_partition)
        self._free_outdated()

    def _free_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()


def _serialize_block(block: tuple) -> Iterator[bytes]:
    """Pickle a block and yield it in chunks, followed by an empty chunk as a terminator."""
    data = pickle.dumps(tuple(block), pickle.HIGHEST_PROTOCOL)
    yield from (
        data[start : start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)
    )
    yield b""


def _deserialize_blocks(pieces: Iterable[bytes]) -> Iterator[tuple]:
    _prepare_worker()
    buffer = io.BytesIO()
    for chunk in pieces:
        buffer.write(chunk)
        if not chunk:
            buffer.seek(0)
            yield pickle.load(buffer)
            buffer.seek(0)


def _prepare_worker() -> None:
    """Reduce a Python worker's per-task garbage collection and memory allocation overhead."""
    # Garbage collection runs after each task and scans all imported modules unless they are frozen.
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
    # Freeing an array this large raises glibc's mmap threshold, so it reuses block memory instead
    # of mapping new pages.
    np.empty(31 * 2**20, np.uint8)


def _checkpoint_to_rdd(packed_df: DataFrame) -> RDD:
    return checkpoint(packed_df).rdd.map(lambda row: bytes(row.piece))


def _key_by_source(source: int, partials: Iterable[tuple]) -> Iterator[tuple]:
    return (((key, source), np.frombuffer(sums)) for key, sums in partials)


def _rekey_partial_sum(copies: int, part: tuple) -> tuple:
    (key, source), values = part
    return (key, source % copies), values


def _total(parts: Iterable[np.ndarray]) -> np.ndarray:
    return split_into_limbs(np.vstack(list(parts))).sum(axis=1)
