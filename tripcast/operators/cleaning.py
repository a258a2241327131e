"""Rules for cleaning entity attributes and deriving flag columns.

Each rule declares the columns it reads and returns the columns it adds or replaces. Rules are
applied in order, so each can use the output of earlier ones.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import if_else, flag, named, recode
from tripcast.functions.conditions import Condition
from tripcast.functions.dates import parse_date, parse_packed_timestamp


class Rule(ABC):
    """Base class for a single cleaning step."""

    @abstractmethod
    def reads(self, name: str) -> bool:
        """Return whether the rule's output may depend on the column ``name``."""

    @abstractmethod
    def columns(self) -> dict[str, Column]:
        """Return the columns to add or replace, keyed by name."""


@dataclass(frozen=True)
class _ColumnRule(Rule):
    column: str

    def reads(self, name: str) -> bool:
        return name == self.column


@dataclass(frozen=True)
class ParseDate(_ColumnRule):
    """Replace a yyyy-M-d string column with the parsed date."""

    def columns(self) -> dict[str, Column]:
        return {self.column: parse_date(named(self.column))}


@dataclass(frozen=True)
class ParsePackedTimestamp(_ColumnRule):
    """Parse a yyyyMMddHHmmss number as a timestamp."""

    output: str

    def columns(self) -> dict[str, Column]:
        return {self.output: parse_packed_timestamp(named(self.column))}


@dataclass(frozen=True)
class AsCategory(_ColumnRule):
    """Copy a numeric code to a string column so that it is also encoded as a category."""

    output: str

    def columns(self) -> dict[str, Column]:
        return {self.output: named(self.column).cast("string")}


@dataclass(frozen=True)
class Canonicalize(_ColumnRule):
    """Normalize spelling variants; ``families`` maps each canonical value to its variants."""

    output: str
    families: Mapping[str, tuple[str, ...]]

    def columns(self) -> dict[str, Column]:
        mapping = {
            old: new for new, variants in self.families.items() for old in variants
        }
        return {self.output: recode(named(self.column), mapping)}


@dataclass(frozen=True)
class AnomalyFlags(_ColumnRule):
    """Flag values outside ``plausible``, a form's default value and years entered by mistake."""

    plausible: tuple[int, int]
    sentinel: int
    year_cutoff: int

    def columns(self) -> dict[str, Column]:
        value = named(self.column)
        return {
            f"b_{self.column}_wrong": flag(~value.between(*self.plausible)),
            f"b_{self.column}_{self.sentinel}": flag(value == self.sentinel),
            f"b_{self.column}_{self.year_cutoff}": flag(value >= self.year_cutoff),
        }


@dataclass(frozen=True)
class RepairAge(_ColumnRule):
    """Keep ``valid`` ages, convert birth years to ages and set all other values to null.

    ``valid`` includes both bounds; ``birth_years`` excludes its upper bound.
    """

    output: str
    valid: tuple[int, int]
    birth_years: tuple[int, int]
    as_of_year: int

    def columns(self) -> dict[str, Column]:
        age = named(self.column)
        is_birth_year = (age >= self.birth_years[0]) & (age < self.birth_years[1])
        derived_age = F.when(is_birth_year, self.as_of_year - age)
        return {self.output: if_else(age.between(*self.valid), age, derived_age)}


@dataclass(frozen=True)
class Flag(Rule):
    """Flag rows that meet a condition. Multiple flags on the same column may overlap."""

    output: str
    condition: Condition

    def reads(self, name: str) -> bool:
        return name == self.condition.column

    def columns(self) -> dict[str, Column]:
        return {self.output: flag(self.condition.test())}


@dataclass(frozen=True)
class CombinationFlag(Rule):
    """Flag rows that meet all conditions of at least one combination; ``negate`` inverts the flag.

    The flag is null only when a null input leaves the result undetermined.
    """

    output: str
    combinations: tuple[tuple[Condition, ...], ...]
    negate: bool = False

    def reads(self, name: str) -> bool:
        return any(
            c.column == name for conditions in self.combinations for c in conditions
        )

    def matches(self) -> Column:
        """Return whether the row matches any combination, ignoring ``negate``."""
        predicates = (
            reduce(operator.and_, (c.test() for c in conditions))
            for conditions in self.combinations
        )
        return reduce(operator.or_, predicates, F.lit(False))

    def columns(self) -> dict[str, Column]:
        return {self.output: flag(~self.matches() if self.negate else self.matches())}


@dataclass(frozen=True)
class Derive(Rule):
    """Add or replace a column using an arbitrary Spark SQL expression."""

    output: str
    expression: str

    def reads(self, name: str) -> bool:
        return True

    def columns(self) -> dict[str, Column]:
        return {self.output: F.expr(self.expression)}


def apply_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Apply ``rules`` in order, batching consecutive independent rules into one projection."""
    pending: dict[str, Column] = {}
    for rule in rules:
        if any(rule.reads(name) for name in pending):
            df, pending = df.withColumns(pending), {}
        pending.update(rule.columns())
    return df.withColumns(pending)
