"""Upserting new and updated rows into a table with a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import named


def upsert(
    target: DataFrame, updates: DataFrame, key_column: str, order_column: str
) -> DataFrame:
    """Upsert the latest row per key from ``updates`` into ``target``, replacing entire rows.

    The latest row is the one with the highest ``order_column``. The result adds ``order_column``
    (null for keys absent from ``updates``) and ``change``: inserted, updated or unchanged.
    """
    value_columns = [name for name in target.columns if name != key_column]
    row_struct = F.struct(*map(named, value_columns))
    # Spark also applies the top-1 filter before the shuffle, which limits skew from hot keys.
    latest_first_window = Window.partitionBy(named(key_column)).orderBy(
        named(order_column).desc()
    )
    latest_updates = (
        updates.select(named(key_column), named(order_column), row_struct.alias("_new"))
        .withColumn("_place", F.row_number().over(latest_first_window))
        .filter("_place = 1")
    )
    old, new = F.col("_old"), F.col("_new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | (new == old), "unchanged")
        .otherwise("updated")
    )
    return (
        target.select(named(key_column), row_struct.alias("_old"))
        .join(latest_updates, key_column, "full")
        .withColumn("_row", F.coalesce(new, old))
        .select(
            named(key_column),
            "_row.*",
            named(order_column),
            change_type.alias("change"),
        )
    )
