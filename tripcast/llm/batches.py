"""Keeping the work of Python tasks within a fixed amount of memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ROWS_PER_BATCH = 256
_BYTES_PER_VALUE = 64

Item = TypeVar("Item")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send Python tasks ``BATCH_BYTES`` at a time, unless it names a size itself.

    Spark's own batches hold tens of megabytes of documents. The executor and every Python worker
    keep several buffers of that size outside the heap, long after the job that needed them.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def values_of(array: pa.Array) -> Iterator:
    """An array's values as Python objects, converting only a few at a time."""
    for start in range(0, len(array), _ROWS_PER_BATCH):
        yield from array.slice(start, _ROWS_PER_BATCH).to_pylist()


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each of which ends as soon as its sizes reach ``limit``."""
    group, size = [], 0
    for item in items:
        group.append(item)
        size += size_of(item)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def map_rows(
    table: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``; they travel in Arrow batches."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(values_of, batch.columns)))
        for group in batch_by_size(transform(rows), _row_bytes, BATCH_BYTES):
            yield pa.record_batch(list(map(list, zip(*group))), schema=arrow_schema)

    task.__name__ = transform.__name__
    return table.mapInArrow(task, schema)


def sum_arrays(
    table: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum over all rows into an array of a fixed ``shape``, calling ``add(sums, batch)``.

    The tasks' sums are merged in a shuffle, so only one array of that shape is collected.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            add(sums, batch)
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "amount": sums.ravel()[cells]})

    task.__name__ = add.__name__
    partial = table.mapInArrow(task, "cell long, amount double")
    merged = partial.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    totals = np.zeros(shape)
    totals.ravel()[merged["cell"].to_numpy()] = merged["amount"].to_numpy()
    return totals


def _row_bytes(row: tuple) -> int:
    sized = (value for value in row if isinstance(value, (str, bytes, np.ndarray)))
    return sum(map(len, sized)) + _BYTES_PER_VALUE * len(row)
