"""Per-entity measures over an event log.

The log is scanned twice. Counts, shares and min/max values have fixed-size state, so they share one
aggregation, which reduces hot keys map-side before the shuffle and also identifies them. Medians
and distinct counts need the raw values and share a second, column-pruned scan. In that scan, rows
of non-hot keys are shuffled once, and each hot key is distributed across many tasks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripcast.functions.columns import finite, named
from tripcast.functions.conditions import Condition, Equals
from tripcast.operators.order_statistics import exact_median
from tripcast.operators.skew import HotKeys, LookupTable
from tripcast.sources.files import checkpoint, materialize_table

_ROW_COUNT_COLUMN = "_rows"


@dataclass(frozen=True)
class AggregateMeasure(ABC):
    """A measure computed by a single aggregate expression."""

    name: str

    @abstractmethod
    def aggregate(self) -> Column:
        """Return the expression that computes the measure over a group of log rows."""


@dataclass(frozen=True)
class TableMeasure(ABC):
    """A measure that requires all values of one column."""

    name: str
    column: str

    @abstractmethod
    def table(
        self, log: DataFrame, key: str, weight: Column, hot_keys: HotKeys
    ) -> DataFrame:
        """Return (key, measure) rows. Keys missing from the result have a null measure."""

    @abstractmethod
    def per_row(self, window: WindowSpec) -> Column:
        """Return the window expression ``finish`` aggregates, for keys that fit in one task."""

    @abstractmethod
    def finish(self, per_row: Column) -> Column:
        """Aggregate the ``per_row`` values into the final measure."""


Measure = AggregateMeasure | TableMeasure


@dataclass(frozen=True)
class RowCount(AggregateMeasure):
    """The row count, optionally filtered by the Spark SQL predicate ``where``."""

    where: str | None = None

    def aggregate(self) -> Column:
        return F.count_if(F.expr(self.where)) if self.where else F.count("*")


@dataclass(frozen=True)
class Share(AggregateMeasure):
    """The fraction of all rows that match a condition.

    A null in the condition's column counts as a non-match. With ``strict``, any such null makes
    the result null.
    """

    condition: Condition
    strict: bool = False

    def aggregate(self) -> Column:
        row_count = F.count("*")
        share = F.try_divide(F.count(F.when(self.condition.test(), 1)), row_count)
        if not self.strict:
            return share
        return F.when(F.count(named(self.condition.column)) == row_count, share)


@dataclass(frozen=True)
class Minimum(AggregateMeasure):
    """The minimum finite value."""

    column: str

    def aggregate(self) -> Column:
        return F.min(finite(named(self.column)))


@dataclass(frozen=True)
class Maximum(AggregateMeasure):
    """The maximum finite value."""

    column: str

    def aggregate(self) -> Column:
        return F.max(finite(named(self.column)))


@dataclass(frozen=True)
class Range(AggregateMeasure):
    """The difference between the maximum and minimum finite values."""

    column: str

    def aggregate(self) -> Column:
        value = finite(named(self.column))
        return F.max(value) - F.min(value)


@dataclass(frozen=True)
class SketchedMedian(AggregateMeasure):
    """The approximate median of finite values, with relative rank error up to 1 / ``accuracy``."""

    column: str
    accuracy: int = 1_000

    def aggregate(self) -> Column:
        return F.percentile_approx(finite(named(self.column)), 0.5, self.accuracy)


@dataclass(frozen=True)
class Latest(AggregateMeasure):
    """The latest date or timestamp."""

    column: str

    def aggregate(self) -> Column:
        return F.max(named(self.column))


@dataclass(frozen=True)
class Custom(AggregateMeasure):
    """An arbitrary Spark SQL aggregate expression."""

    expression: str

    def aggregate(self) -> Column:
        return F.expr(self.expression)


@dataclass(frozen=True)
class DistinctCount(TableMeasure):
    """The exact number of distinct values, including null by default."""

    count_null: bool = True

    def table(
        self, log: DataFrame, key: str, weight: Column, hot_keys: HotKeys
    ) -> DataFrame:
        distinct_df = (
            log.select(named(key), named(self.column)).toDF("key", "value").distinct()
        )
        count_expr = F.count("*" if self.count_null else "value")
        return distinct_df.groupBy("key").agg(count_expr).toDF(key, self.name)

    def per_row(self, window: WindowSpec) -> Column:
        value = named(self.column)
        rank = F.dense_rank().over(window.orderBy(value.asc_nulls_last()))
        return rank if self.count_null else F.when(value.isNotNull(), rank).otherwise(0)

    def finish(self, per_row: Column) -> Column:
        return F.max(per_row).cast("long")


@dataclass(frozen=True)
class Median(TableMeasure):
    """The exact median of finite values, averaging the middle two when the count is even."""

    def table(
        self, log: DataFrame, key: str, weight: Column, hot_keys: HotKeys
    ) -> DataFrame:
        value = finite(named(self.column).cast("double"))
        values_df = log.select(named(key), value, weight).toDF("key", "value", "n")
        return exact_median(values_df, hot_keys).toDF(key, self.name)

    def per_row(self, window: WindowSpec) -> Column:
        value = named(self.column).cast("double")
        ordered = window.orderBy(value)
        running_window = ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        finite_count = F.count(finite(value))
        median_offset = 2 * finite_count.over(running_window) - finite_count.over(
            full_window
        )
        return F.when(median_offset.isin(0, 1, 2), finite(value))

    def finish(self, per_row: Column) -> Column:
        return F.min(per_row) / 2 + F.max(per_row) / 2


def build_value_shares(column: str, values: Mapping[str, str]) -> tuple[Share, ...]:
    """Build a strict ``Share`` for each (measure name, ``column`` value) pair in ``values``."""
    return tuple(
        Share(name, Equals(column, value), strict=True)
        for name, value in values.items()
    )


def build_spread_measures(column: str) -> tuple[Measure, ...]:
    """Build the ``<column>_min``, ``_max``, ``_med`` and ``_range`` measures."""
    return (
        Minimum(f"{column}_min", column),
        Maximum(f"{column}_max", column),
        Median(f"{column}_med", column),
        Range(f"{column}_range", column),
    )


def summarize(
    log: DataFrame, key: str, measures: Sequence[Measure], only: DataFrame | None = None
) -> DataFrame:
    """Aggregate the log to one row per non-null ``key``, with one column per measure.

    Use a struct column for a composite key; its fields may be null. ``only`` is a single-column
    DataFrame of keys to include. If it can be broadcast, other keys are filtered out during the
    scan. Otherwise filtering would cost as much as aggregating, so it is applied after aggregation.
    """
    log = log.filter(named(key).isNotNull())
    table_measures = [
        measure for measure in measures if isinstance(measure, TableMeasure)
    ]
    if only is not None and table_measures:
        key_lookup = LookupTable.of(only.toDF(key))
        only = key_lookup.table
        if key_lookup.is_small:
            log, only = key_lookup.join_to(log, key, "left_semi"), None

    def filter_keys(df: DataFrame) -> DataFrame:
        return df if only is None else df.join(only.toDF(key), key, "left_semi")

    aggregates = [
        m.aggregate().alias(m.name) for m in measures if isinstance(m, AggregateMeasure)
    ]
    summary = log.groupBy(named(key)).agg(
        F.count("*").alias(_ROW_COUNT_COLUMN), *aggregates
    )
    if table_measures:
        summary = checkpoint(summary)
        columns = dict.fromkeys([key, *(measure.column for measure in table_measures)])
        measures_df = _aggregate_values(
            log.select(*map(named, columns)), key, table_measures, summary
        )
        summary = summary.join(filter_keys(measures_df), key)
    else:
        summary = filter_keys(summary)
    return summary.select(named(key), *[named(measure.name) for measure in measures])


def join_measures(
    entities: DataFrame,
    id_column: str,
    log: DataFrame,
    key: str,
    measures: Sequence[Measure],
) -> DataFrame:
    """Left-join the measures onto ``entities``. Entities with no events get null measures."""
    summary = summarize(log, key, measures, only=entities.select(named(id_column)))
    return entities.join(summary.withColumnRenamed(key, id_column), id_column, "left")


def _aggregate_values(
    df: DataFrame, key: str, measures: Sequence[TableMeasure], key_counts: DataFrame
) -> DataFrame:
    """Compute ``measures`` for each key in ``key_counts``, the per-key row counts of ``df``."""
    if hot_keys := HotKeys.from_counts(key_counts, key, _ROW_COUNT_COLUMN):
        df = materialize_table(df)
        measures_df = key_counts.select(named(key))
        for measure in measures:
            measures_df = measures_df.join(
                measure.table(df, key, F.lit(1), hot_keys), key, "left"
            )
        return measures_df
    window = Window.partitionBy(named(key))
    windowed_df = df.select(
        named(key), *[m.per_row(window).alias(m.name) for m in measures]
    )
    aggregates = [
        measure.finish(named(measure.name)).alias(measure.name) for measure in measures
    ]
    return windowed_df.groupBy(named(key)).agg(*aggregates)
