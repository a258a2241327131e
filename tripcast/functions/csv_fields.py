"""Validate and parse individual CSV lines.

Spark's CSV reader converts empty strings to null and silently repairs invalid quoting. Here an
empty string is a distinct value with its own features and malformed lines must be quarantined,
so each line is validated against RFC 4180 instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tripcast.functions.columns import finite

NULL_TEXT = "NA"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"


def is_valid_record(line: Column, field_count: int) -> Column:
    """Check whether the line is properly quoted and has exactly ``field_count`` fields."""
    return line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{field_count - 1}}}\z"
    )


def split_record(line: Column) -> Column:
    """Split a line that passed ``is_valid_record`` into fields, preserving their quotes."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ",", -1))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. NA (quoted or not) and invalid numbers become null."""
    inner = F.substring(field, 2, F.length(field) - 2)
    text = F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast(data_type)))
    return F.nullif(text, F.lit(NULL_TEXT)).try_cast(data_type)
