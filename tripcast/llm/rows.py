"""Row key helpers for computing results on narrow DataFrames and joining them back to wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import named, unique_column_name
from tripcast.operators.skew import LookupTable


def text_or_empty(column: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(column)), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) join key. It is never null, so rows with a null id still match."""
    return F.struct(
        named(id_column).alias("id"), F.xxhash64(named(text_column)).alias("text_hash")
    )


def min_by_id(key: Column) -> Column:
    """Aggregate to the minimum of structs whose first field is ``id``, ordering null ids last."""
    return F.min(F.struct(key["id"].isNull(), key.alias("key")))["key"]


def anti_join_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``excluded_keys``."""
    join_key = unique_column_name("_key", df)
    lookup = LookupTable.of(excluded_keys.toDF(join_key))
    return lookup.join_to(df.withColumn(join_key, key), join_key, "left_anti").drop(
        join_key
    )
