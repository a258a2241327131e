"""Screen features before training by the gain of their best root split."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.boosting.binning import rank_distinct_values, compute_bin_ranges
from tripcast.boosting.settings import BoostSettings
from tripcast.functions.columns import named
from tripcast.functions.ranking import decode_label, encode_label
from tripcast.operators.order_statistics import running_totals
from tripcast.operators.tables import melt_numbers
from tripcast.sources.files import checkpoint
from tripcast.sources.tables import create_local_table

_GAIN_SCHEMA = "class_id int, key int, value double, missing_left boolean, gain double"


def find_best_root_splits(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    counts: Mapping[str, int],
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Return the root split with the highest positive gain for each class and numeric column.

    ``counts`` are the ``class_counts`` of the labelled rows in ``df``. The search is exact: every
    value is tried as a threshold, with values at or below it going left and nulls tried on both
    sides. Class probabilities are uniform before the first tree, so each child's gradient and
    hessian depend only on its total and per-class row counts.
    """
    names = decode_label(F.col("class_id"), sorted(counts)), decode_label(
        F.col("key"), columns
    )
    return (
        _compute_positive_gains(df, columns, label_col, counts, settings)
        # Pre-aggregate with a hash aggregate, since the struct max below needs a sort aggregate.
        .groupBy("class_id", "key", "missing_left")
        .agg(F.max("gain").alias("gain"), F.max_by("value", "gain").alias("value"))
        .groupBy("class_id", "key")
        .agg(F.max(F.struct("gain", "value", "missing_left")).alias("best"))
        .select(*names, "best.*")
        .toDF("label", "feature", "gain", "threshold", "missing_left")
    )


def compute_gains_by_resolution(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    counts: Mapping[str, int],
    resolutions: Sequence[int],
) -> DataFrame:
    """Return the training bin thresholds and exact and binned gains per ``max_bins`` and column.

    ``exact_gain`` is the highest gain from ``find_best_root_splits`` across all classes, or 0 if
    there is none. ``binned_gain`` is the highest gain among splits on bin boundaries.
    """
    gains_df = _compute_positive_gains(df, columns, label_col, counts, BoostSettings())
    max_gains_df = checkpoint(
        gains_df.groupBy("key", "value").max("gain").toDF("key", "high", "gain")
    )
    ranked_df = rank_distinct_values(df, columns)
    bin_dfs = [
        compute_bin_ranges(ranked_df, n).withColumn("max_bins", F.lit(n))
        for n in resolutions
    ]
    thresholds = F.array_remove(F.sort_array(F.collect_list("low")), F.min("low"))
    binned_df = (
        reduce(DataFrame.union, bin_dfs)
        .join(max_gains_df, ["key", "high"], "left")
        .groupBy("max_bins", "key")
        .agg(F.sum("n_values"), thresholds, F.max("gain"))
        .toDF("max_bins", "key", "n_values", "thresholds", "binned_gain")
    )
    exact_df = max_gains_df.groupBy("key").agg(F.max("gain").alias("exact_gain"))
    output_keys = [
        (n, key, name) for n in resolutions for key, name in enumerate(columns)
    ]
    return (
        create_local_table(
            df.sparkSession, output_keys, "max_bins int, key int, feature string"
        )
        .join(binned_df, ["max_bins", "key"], "left")
        .join(exact_df, "key", "left")
        .withColumn("thresholds", F.coalesce("thresholds", F.array()))
        .fillna(0)
        .select(
            "max_bins", "feature", "n_values", "thresholds", "exact_gain", "binned_gain"
        )
    )


def _compute_positive_gains(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    counts: Mapping[str, int],
    settings: BoostSettings,
) -> DataFrame:
    """Return all valid root splits with positive gain, by class and column index."""
    classes = sorted(counts)
    total = sum(counts.values())
    if len(classes) < 2:
        return create_local_table(df.sparkSession, [], _GAIN_SCHEMA)
    p = Fraction(1, len(classes))
    row_hessian = 2 * p * (1 - p)
    min_child_rows = max(
        1, math.ceil(Fraction(settings.min_child_weight) / row_hessian)
    )

    def score(n: Column, class_n: Column) -> Column:
        gradient = n * float(p) - class_n
        return gradient * gradient / (n * float(row_hessian) + settings.l2)

    left_n = F.col("left_n")
    left_class_n = F.col("left_of_class")
    class_total = F.get(F.lit([counts[name] for name in classes]), F.col("class_id"))
    split_score = score(left_n, left_class_n) + score(
        total - left_n, class_total - left_class_n
    )
    return (
        _compute_left_counts(df, columns, label_col, counts)
        .filter(left_n.between(min_child_rows, total - min_child_rows))
        .select("*", F.posexplode("left_by_class").alias("class_id", "left_of_class"))
        .withColumn("gain", (split_score - score(F.lit(total), class_total)) / 2)
        .filter(F.col("gain") > 0)
    )


def _compute_left_counts(
    df: DataFrame, columns: Sequence[str], label_col: str, counts: Mapping[str, int]
) -> DataFrame:
    """Count left-child rows, in total and by class, per column, threshold and null direction."""
    classes = sorted(counts)
    totals = {"n": sum(counts.values())} | {
        f"c{i}": counts[c] for i, c in enumerate(classes)
    }
    class_aggs = [
        F.count_if(F.col("_class") == i).alias(f"c{i}") for i in range(len(classes))
    ]
    class_id = encode_label(named(label_col).cast("string"), classes).alias("_class")
    value_counts_df = (
        melt_numbers(df.select("*", class_id), columns, F.col("_class"))
        .filter(F.isnotnull("value"))
        .groupBy("key", "value")
        .agg(F.count("*").alias("n"), *class_aggs)
    )
    left_n, *left_by_class = [
        F.expr(f"{name}_through + if(missing_left, {total} - {name}_total, 0)")
        for name, total in totals.items()
    ]
    return (
        running_totals(value_counts_df, list(totals))
        .withColumn("missing_left", F.explode(F.lit([False, True])))
        .select(
            "key",
            "value",
            "missing_left",
            left_n.alias("left_n"),
            F.array(*left_by_class).alias("left_by_class"),
        )
    )
