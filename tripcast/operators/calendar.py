"""Convert dates and timestamps into calendar features that generalize to later periods."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tripcast.functions import dates
from tripcast.functions.columns import flag, named
from tripcast.operators.tables import columns_of_type

OPTIONAL_PARTS: dict[str, Callable[[Column], Column]] = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "week": dates.week_of_year,
    "day": F.dayofmonth,
    "yday": F.dayofyear,
    "is_missing": F.isnull,
    "epoch_days": F.unix_date,
}


@dataclass(frozen=True)
class CalendarRules:
    """Configuration of weekend days, closed days and season months. Sunday is weekday 1.

    ``numeric_parts`` and ``category_parts`` enable additional ``OPTIONAL_PARTS``, as numeric
    features named ``<date>_<part>`` or categorical features named ``<date>_<part>_factor``.
    """

    weekend_days: tuple[int, ...] = (dates.SATURDAY, dates.SUNDAY)
    closed_days: tuple[int, ...] = ()
    season_months: tuple[int, ...] = ()
    numeric_parts: tuple[str, ...] = ()
    category_parts: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown = sorted(
            {*self.numeric_parts, *self.category_parts} - set(OPTIONAL_PARTS)
        )
        if unknown:
            raise ValueError(
                f"unknown date parts {unknown}; choose from {list(OPTIONAL_PARTS)}"
            )


def split_timestamps(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Replace each timestamp ``t`` with ``t_date``, ``t_hour``, ``t_minute`` and ``t_second``."""
    timestamp_columns = columns_of_type(df, (TimestampType, TimestampNTZType), skip)
    extractors = {
        "date": F.to_date,
        "hour": F.hour,
        "minute": F.minute,
        "second": F.second,
    }
    part_columns = {
        f"{t}_{part}": extract(named(t))
        for t in timestamp_columns
        for part, extract in extractors.items()
    }
    return df.withColumns(part_columns).drop(*timestamp_columns)


def build_date_diff_columns(date_columns: Sequence[str]) -> dict[str, Column]:
    """Build ``d_<a>_<b>``, the days from ``b`` to ``a``, for each ordered pair of date columns."""
    return {
        f"d_{a}_{b}": F.datediff(named(a), named(b))
        for a, b in permutations(date_columns, 2)
    }


def add_date_features(
    df: DataFrame,
    rules: CalendarRules,
    holidays_df: DataFrame | None = None,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Add time, calendar and date-difference features for dates and timestamps not in ``skip``.

    ``holidays_df`` has a date column ``holiday`` and may contain duplicates. The date columns are
    kept for time-based splits but should not be used as features, because rows to be scored are
    later than every date seen in training. ``df`` may be a streaming DataFrame.
    """
    df = split_timestamps(df, skip)
    date_columns = columns_of_type(df, DateType, skip)
    features: dict[str, Column] = {}
    holiday_columns = [f"_holiday_{i}" for i in range(len(date_columns))]
    for name, holiday_column in zip(date_columns, holiday_columns):
        is_holiday = F.lit(False)
        if holidays_df is not None:
            # Safe to broadcast at any table size: there are at most 366 distinct dates per year.
            lookup_df = F.broadcast(
                holidays_df.select(F.col("holiday").alias(holiday_column)).distinct()
            )
            df = df.join(lookup_df, named(name) == named(holiday_column), "left")
            is_holiday = F.isnotnull(holiday_column)
        features |= _build_date_features(name, rules, is_holiday)
    return df.withColumns(features | build_date_diff_columns(date_columns)).drop(
        *holiday_columns
    )


def _build_date_features(
    name: str, rules: CalendarRules, is_holiday: Column
) -> dict[str, Column]:
    date = named(name)
    weekday = F.dayofweek(date)
    is_closed = weekday.isin(list(rules.closed_days)) | is_holiday
    features = {
        "wday": weekday.cast("string"),
        "is_weekend": dates.weekend_flag(date, rules.weekend_days),
        "is_holiday": F.when(F.isnotnull(date), flag(is_closed)),
        "day_int": F.dayofmonth(date),
        "same_season": dates.season_flag(date, rules.season_months),
    }
    for part in rules.numeric_parts:
        features[part] = OPTIONAL_PARTS[part](date)
    for part in rules.category_parts:
        features[f"{part}_factor"] = OPTIONAL_PARTS[part](date).cast("string")
    return {f"{name}_{suffix}": feature for suffix, feature in features.items()}
