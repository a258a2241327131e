"""Declarative single-column predicates for use in configurations.

Null handling varies: comparisons and string matches return null for null input, while set
membership returns false. Strings are matched as stored, without normalization.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from tripcast.functions.columns import is_in, named


@dataclass(frozen=True)
class Equals:
    """True if the column equals ``value``."""

    column: str
    value: str | int | float

    def test(self) -> Column:
        return named(self.column) == self.value


@dataclass(frozen=True)
class OneOf:
    """True if the column value is in ``values``."""

    column: str
    values: tuple[str | int | float, ...]

    def test(self) -> Column:
        return is_in(named(self.column), self.values)


@dataclass(frozen=True)
class Contains:
    """True if the column contains the substring ``text``."""

    column: str
    text: str

    def test(self) -> Column:
        return named(self.column).contains(self.text)


@dataclass(frozen=True)
class Matches:
    """True if the regular expression ``pattern`` matches anywhere in the column value."""

    column: str
    pattern: str

    def test(self) -> Column:
        return named(self.column).rlike(self.pattern)


Condition = Equals | OneOf | Contains | Matches
