"""Profile many columns at once with exact statistics or approximate sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.functions.ranking import decode_label
from tripcast.operators.encoding import is_rare
from tripcast.operators.order_statistics import median_from_counts
from tripcast.operators.tables import melt, melt_numbers
from tripcast.sources.files import checkpoint

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# The relative standard error of approximate distinct counts.
DISTINCT_COUNT_ERROR = 0.02

_SKETCH_MERGE_GROUPS = 64


def describe_numbers(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column, grouped by ``by``.

    Returns (by, feature, n, n_missing, n_distinct, min_value, max_value, mean_value,
    median_value), all derived from a single table of value counts.
    """
    value, n = F.col("value"), F.col("n")
    value_counts = checkpoint(
        melt_numbers(df, columns, named(by).alias("group"))
        .groupBy("group", "key", "value")
        .agg(F.count("*").alias("n"))
        .select(F.struct("group", F.col("key").alias("column")).alias("key"), value, n)
    )
    non_null_count = F.sum(F.when(value.isNotNull(), n).otherwise(0))
    statistics = value_counts.groupBy("key").agg(
        F.sum(n).alias("n"),
        (F.sum(n) - non_null_count).alias("n_missing"),
        F.count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(F.sum(value * n), non_null_count).alias("mean_value"),
    )
    medians = median_from_counts(value_counts.filter(value.isNotNull()))
    return statistics.join(medians, "key", "left").select(
        F.col("key.group").alias(by),
        decode_label(F.col("key.column"), columns).alias("feature"),
        *statistics.columns[1:],
        F.col("median").alias("median_value"),
    )


def sketch_quantiles(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Return (feature, k, edge, n_present, n_missing); ``edge`` approximates quantile k / bins."""
    probabilities = [k / bins for k in range(1, bins)]
    feature = decode_label(F.col("key"), columns).alias("feature")
    return (
        melt_numbers(df, columns)
        .groupBy("key")
        .agg(
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "edges"
            ),
            F.count("value").alias("n_present"),
            F.count_if(F.isnull("value")).alias("n_missing"),
        )
        .select(
            feature, F.posexplode("edges").alias("k", "edge"), "n_present", "n_missing"
        )
        .withColumn("k", F.col("k") + 1)
    )


def sketch_distinct_entities(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Compute the exact row count and approximate distinct entity count for each column value.

    Returns (column_name, value, n, entities).
    """
    estimate = F.approx_count_distinct("_entity", DISTINCT_COUNT_ERROR)
    hashed_df = df.withColumn("_entity", F.xxhash64(named(id_column)))
    return (
        melt(hashed_df, columns, "string", ("column_name", "value"), keep=["_entity"])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"), estimate.alias("entities"))
    )


def sketch_frequent_levels(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return (column_name, level, n, total) for levels in at least ``min_share`` of the rows.

    Uses a fixed-size frequent-items sketch in a single pass, without materializing all values.
    ``n`` never undercounts, and overcounts by at most a quarter of ``min_share`` of the rows. Thus
    no frequent level is missed, and none below three quarters of ``min_share`` is reported.
    """
    capacity = math.ceil(11 / min_share)
    k = math.ceil(2 / min_share)
    # Merge partial sketches in two stages so that one task per column need not merge them all.
    merge_group = F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    return (
        melt(
            df.withColumn("_group", merge_group),
            columns,
            "string",
            ("column_name", "v"),
            ["_group"],
        )
        .groupBy("column_name", "_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(v, {capacity}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            "column_name", "total", f"inline(approx_top_k_estimate(sketch, {k}))"
        )
        .filter(~is_rare(F.col("count"), F.col("total"), min_share))
        .selectExpr("column_name", "item AS level", "count AS n", "total")
    )
