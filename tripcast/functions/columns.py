"""Column helpers with null semantics that downstream features depend on."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return F.expr(quoted(name))


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is unused in all ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def flag(predicate: Column) -> Column:
    """Cast a predicate to 1 or 0, preserving nulls."""
    return predicate.cast("int")


def if_else(predicate: Column, if_true: Any, if_false: Any) -> Column:
    """Return ``if_true`` or ``if_false`` based on the predicate, or null if it is null."""
    return F.when(predicate, if_true).when(~predicate, if_false)


def is_in(value: Column, members: Iterable[Any]) -> Column:
    """Test membership without ever returning null. Null matches only if ``None`` is a member."""
    members = list(members)
    non_null_members = [member for member in members if member is not None]
    return F.when(F.isnull(value), None in members).otherwise(
        value.isin(non_null_members)
    )


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Replace values using ``mapping``, leaving nulls and unmapped values unchanged."""
    if not mapping:
        return value
    lookup = F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])
    return F.coalesce(F.try_element_at(lookup, value), value)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.lit(list(values)).cast("array<string>")
