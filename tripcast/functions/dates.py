"""Date parsing and date part extraction.

Invalid input becomes null instead of failing the job, and no result depends on the time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.functions.columns import flag, is_in

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-M-d string, returning null unless the entire string is a valid date."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_packed_timestamp(number: Column) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss number as ``timestamp_ntz``, returning null if invalid."""
    year = F.floor(number / 10**10)
    month, day, hour, minute, second = (
        F.floor(number / 10**k) % 100 for k in (8, 6, 4, 2, 0)
    )
    # Spark would read second 60 as the start of the next minute.
    well_formed = number.between(10**13, 10**14 - 1) & (second < 60)
    return F.when(
        well_formed, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    )


def encode_start_of_day(date: dt.date) -> int:
    """Encode the start of ``date`` as a yyyyMMddHHmmss integer."""
    return (date.year * 10_000 + date.month * 100 + date.day) * 1_000_000


def month_label(date: Column) -> Column:
    """Format the date as yyyy-MM."""
    return F.substring(date.cast("date").cast("string"), 1, 7)


def week_of_year(date: Column) -> Column:
    """Return the week number, counting seven-day periods from 1 January (not ISO weeks)."""
    return F.ceil(F.dayofyear(date) / 7).cast("int")


def weekend_flag(date: Column, days: Iterable[int]) -> Column:
    """Return 1 if the day of the week is in ``days``, else 0. Null dates return null."""
    return flag(F.dayofweek(date).isin(list(days)))


def season_flag(date: Column, months: Iterable[int]) -> Column:
    """Return 1 if the month is in ``months``, else 0. Null dates return 0."""
    return flag(is_in(F.month(date), months))
