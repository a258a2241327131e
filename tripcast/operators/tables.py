"""Reshaping, selecting and splitting tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tripcast.functions.columns import named, quoted
from tripcast.functions.dates import (
    encode_start_of_day,
    parse_date,
    parse_packed_timestamp,
)
from tripcast.operators.skew import HotKeys, join_spread


def stack(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """All rows of both tables, matched by column name. A column that one lacks is null there."""
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def split_by_label(
    rows: DataFrame, id_column: str, label: str, keep_id: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The labelled rows, by default without their id, and the other rows without the label."""
    train = rows.filter(named(label).isNotNull())
    test = rows.filter(named(label).isNull()).drop(label)
    return (train if keep_id else train.drop(id_column)), test


def columns_of_type(
    rows: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...],
    skip: Iterable[str] = (),
) -> list[str]:
    """Names of the columns with one of ``types``, other than ``skip``. Runs no job."""
    skip = set(skip)
    return [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, types) and f.name not in skip
    ]


def melt(
    rows: DataFrame,
    columns: Sequence[str],
    as_type: str,
    into: tuple[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per input row and listed column, holding the column's name and value ``into``."""
    kept = [named(name) for name in keep]
    cast = [named(name).cast(as_type).alias(name) for name in columns]
    return rows.unpivot(kept, cast, *into)


def melt_numbers(rows: DataFrame, columns: Sequence[str], *keep: Column) -> DataFrame:
    """``melt`` into (key, value) for many numeric columns, ``key`` being a column's position.

    Grouping by a position costs much less than grouping by a name.
    """
    values = F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    )
    return rows.select(
        *keep, F.posexplode(values.cast("array<double>")).alias("key", "value")
    )


def filter_events_by_entities(
    events: DataFrame,
    key: str,
    entities: DataFrame,
    id_column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """The events that belong to one of ``entities``, repeats kept."""
    ids = entities.select(named(id_column).alias(key))
    return join_spread(events, ids, key, "left_semi", hot).select(
        *map(named, events.columns)
    )


@dataclass(frozen=True)
class Cohort:
    """The entities whose ``column`` holds a real time on or after ``start``.

    The column may be a date, a timestamp, yyyy-M-d text or a yyyyMMddHHmmss number.
    """

    column: str
    start: dt.date

    def select(self, entities: DataFrame) -> DataFrame:
        """The rows that belong to the cohort."""
        return entities.filter(self._test(entities.schema[self.column].dataType))

    def _test(self, data_type: DataType) -> Column:
        value = named(self.column)
        if isinstance(data_type, NumericType):
            # Comparing the stored number lets the scan skip older row groups.
            is_real = parse_packed_timestamp(value).isNotNull()
            return (value >= encode_start_of_day(self.start)) & is_real
        if isinstance(data_type, StringType):
            return parse_date(value) >= F.lit(self.start)
        return value >= F.lit(self.start).cast(data_type)
