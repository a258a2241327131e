"""JSON serialization of feature configurations, so new datasets need no code changes.

An object's ``type`` key names a rule, condition or measure class, and the remaining keys are
its fields. Dates use the yyyy-MM-dd format.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from typing import Any

from tripcast.functions import conditions
from tripcast.operators import cleaning, measures
from tripcast.operators.calendar import CalendarRules
from tripcast.operators.features import FeatureConfig
from tripcast.operators.tables import Cohort

_TYPES = {
    cls.__name__: cls
    for cls in (
        conditions.Contains,
        conditions.Equals,
        conditions.Matches,
        conditions.OneOf,
        cleaning.AnomalyFlags,
        cleaning.AsCategory,
        cleaning.Canonicalize,
        cleaning.CombinationFlag,
        cleaning.Derive,
        cleaning.Flag,
        cleaning.ParseDate,
        cleaning.ParsePackedTimestamp,
        cleaning.RepairAge,
        measures.Custom,
        measures.DistinctCount,
        measures.Latest,
        measures.Maximum,
        measures.Median,
        measures.Minimum,
        measures.Range,
        measures.RowCount,
        measures.Share,
        measures.SketchedMedian,
    )
}


def config_from_json(document: Mapping[str, Any]) -> FeatureConfig:
    """Build a configuration from parsed JSON."""
    kwargs = {name: _deserialize_value(value) for name, value in document.items()}
    if cohort := kwargs.get("cohort"):
        kwargs["cohort"] = Cohort(
            cohort["column"], dt.date.fromisoformat(cohort["start"])
        )
    if "calendar" in kwargs:
        kwargs["calendar"] = CalendarRules(**kwargs["calendar"])
    return FeatureConfig(**kwargs)


def config_to_json(value: Any) -> Any:
    """Serialize a configuration, or part of one, to the format ``config_from_json`` reads."""
    if is_dataclass(value):
        type_name = type(value).__name__
        field_values = {
            f.name: config_to_json(getattr(value, f.name)) for f in fields(value)
        }
        return (
            {"type": type_name, **field_values} if type_name in _TYPES else field_values
        )
    if isinstance(value, Mapping):
        return {key: config_to_json(item) for key, item in value.items()}
    if isinstance(value, tuple):
        return [config_to_json(item) for item in value]
    return value.isoformat() if isinstance(value, dt.date) else value


def _deserialize_value(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(_deserialize_value(item) for item in value)
    if not isinstance(value, Mapping):
        return value
    field_values = {key: _deserialize_value(item) for key, item in value.items()}
    if not isinstance(field_values.get("type"), str):
        return field_values
    type_name = field_values.pop("type")
    if type_name not in _TYPES:
        raise ValueError(f"unknown type {type_name!r}; choose from {sorted(_TYPES)}")
    return _TYPES[type_name](**field_values)
