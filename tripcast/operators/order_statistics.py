"""Running totals and exact medians for arbitrarily large groups.

A window function would sort an entire group in one task, so rows are range-partitioned evenly
instead. Each range computes a local cumulative sum, offset by the sums of the key's earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripcast.operators.skew import HotKeys
from tripcast.sources.files import checkpoint


def running_totals(value_counts: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Compute running totals of ``sum_columns`` per ``key``, ordered by ``value``.

    Values must be unique within each key. Adds ``<column>_through`` (the cumulative sum including
    the current row) and ``<column>_total``.
    """
    partitioned_df, ranges = _partition_by_range(value_counts, sum_columns)
    return _add_cumulative_sums(partitioned_df.join(ranges, "_range"), sum_columns)


def median_from_counts(value_counts: DataFrame) -> DataFrame:
    """Compute (key, median) from (key, value, n) rows with distinct, non-null values per key.

    Only the one or two ranges around each key's median are sorted. The list of those ranges is
    broadcast, so the number of keys must be small and bounded, as with hot keys or feature columns.
    """
    partitioned_df, ranges = _partition_by_range(value_counts, ["n"])
    median_ranges = ranges.filter(
        "2 * n_before <= n_total AND 2 * (n_before + n_within) >= n_total"
    )
    return _average_middle_values(
        _add_cumulative_sums(
            partitioned_df.join(F.broadcast(median_ranges), "_range"), ["n"]
        )
    )


def exact_median(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute (key, median) from (key, value, n) rows, where ``n`` is a frequency weight.

    Nulls are ignored. Non-hot keys are sorted in a window. Hot keys are reduced to value counts
    and then range-partitioned.
    """
    df = df.filter(F.isnotnull("value"))
    running_window = _cumulative_window("key")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "n_through": F.sum("n").over(running_window),
        "n_total": F.sum("n").over(full_window),
    }
    if not hot_keys:
        return _average_middle_values(df.withColumns(totals))
    df = hot_keys.mark(df, F.col("key"), "hot")
    hot_counts = df.filter("hot").groupBy("key", "value").agg(F.sum("n").alias("n"))
    return _average_middle_values(df.filter("NOT hot").withColumns(totals)).union(
        median_from_counts(hot_counts)
    )


def _partition_by_range(
    value_counts: DataFrame, sum_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows tagged with ``_range``, and each range's subtotal, offset and key total."""
    range_id = F.struct("key", F.spark_partition_id().alias("number"))
    # Spark resamples the range bounds on every run, so both outputs must read the same checkpoint.
    df = checkpoint(
        value_counts.repartitionByRange("key", "value").withColumn("_range", range_id)
    )
    running_window = Window.partitionBy("_range.key").orderBy("_range.number")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = df.groupBy("_range").agg(
        *[F.sum(c).alias(f"{c}_within") for c in sum_columns]
    )
    sums = {}
    for column in sum_columns:
        subtotal = F.col(f"{column}_within")
        sums[f"{column}_before"] = F.sum(subtotal).over(running_window) - subtotal
        sums[f"{column}_total"] = F.sum(subtotal).over(full_window)
    return df, ranges.withColumns(sums)


def _add_cumulative_sums(df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    window = _cumulative_window("_range")
    sums = {
        f"{c}_through": F.col(f"{c}_before") + F.sum(c).over(window)
        for c in sum_columns
    }
    temp_columns = [
        f"{c}_{suffix}" for c in sum_columns for suffix in ("before", "within")
    ]
    return df.withColumns(sums).drop("_range", *temp_columns)


def _cumulative_window(partition_column: str) -> WindowSpec:
    ordered = Window.partitionBy(partition_column).orderBy("value")
    return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _average_middle_values(cumulative_df: DataFrame) -> DataFrame:
    """Compute each key's median by averaging its one or two middle values."""
    middle_df = cumulative_df.filter(
        "2 * n_through >= n_total AND 2 * (n_through - n) <= n_total"
    )
    median = F.min("value") / 2 + F.max("value") / 2
    return middle_df.groupBy("key").agg(median.alias("median"))
