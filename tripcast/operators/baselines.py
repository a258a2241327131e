"""Class-frequency ranking baselines for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import named, string_array
from tripcast.functions.dates import month_label
from tripcast.functions.ranking import discounted_gain, encode_label
from tripcast.operators.labels import sort_classes_by_frequency, class_counts
from tripcast.operators.skew import join_spread


def rank_by_segment(
    labelled_df: DataFrame,
    df: DataFrame,
    segment_column: str,
    label_column: str,
    k: int,
) -> DataFrame:
    """Add the top ``k`` labels to each row of ``df``, ranked by frequency within its segment.

    Null is treated as its own segment. Ties and segments with no labelled rows fall back to the
    global ranking. Each score is the label's share of the segment, or null if the segment has no
    labelled rows.
    """
    global_ranking = sort_classes_by_frequency(class_counts(labelled_df, label_column))
    fallback = string_array(global_ranking[:k])
    segment_key = F.struct(named(segment_column).alias("value")).alias("_segment")
    label = named(label_column).cast("string").alias("label")
    global_rank = encode_label(F.col("label"), global_ranking).alias("place")
    # Each segment has one row per class, and class_counts has validated the number of classes.
    segments_df = (
        labelled_df.groupBy(segment_key, label)
        .agg(F.count("*").alias("n"))
        .groupBy("_segment")
        .agg(
            _collect_first_k(
                k, (-F.col("n")).alias("fewer"), global_rank, "label", "n"
            ).alias("_best"),
            F.sum("n").alias("_total"),
        )
    )
    padded_labels = F.slice(F.array_union(F.col("_best.label"), fallback), 1, k)

    def get_label_share(_: Column, position: Column) -> Column:
        return F.coalesce(F.get("_best.n", position), F.lit(0)) / F.col("_total")

    return (
        join_spread(df.select("*", segment_key), segments_df, "_segment", "left")
        .withColumn("top_labels", F.coalesce(padded_labels, fallback))
        .withColumn("top_scores", F.transform("top_labels", get_label_share))
        .drop("_segment", "_best", "_total")
    )


def backtest_frequencies(
    labelled_df: DataFrame, date_column: str, label_column: str, k: int
) -> DataFrame:
    """Evaluate each month after the first using the class frequencies of all earlier months.

    Returns (month, top_labels, n_train, n_holdout, error, ndcg).
    """
    classes = string_array(class_counts(labelled_df, label_column))
    month = month_label(named(date_column)).alias("month")
    # Aggregate to one row per month and class, including classes with a zero count.
    counts_df = (
        labelled_df.filter(
            named(date_column).isNotNull() & named(label_column).isNotNull()
        )
        .groupBy(month, named(label_column).cast("string").alias("label"))
        .count()
        .groupBy("month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias(
                "counts"
            )
        )
        .select("month", "counts", F.explode(classes).alias("label"))
        .select(
            "month", "label", F.expr("coalesce(try_element_at(counts, label), 0) AS n")
        )
    )
    n, prior_count = F.col("n"), F.col("earlier")
    cumulative_window = Window.partitionBy("label").orderBy("month")
    position = F.row_number().over(
        Window.partitionBy("month").orderBy(prior_count.desc(), "label")
    )
    rank = F.col("rank")
    ranked_labels = F.sort_array(
        F.collect_list(F.when(rank > 0, F.struct("rank", "label")))
    )
    return (
        counts_df.withColumn("earlier", F.sum(n).over(cumulative_window) - n)
        .withColumn(
            "rank", F.when((prior_count > 0) & (position <= k), position).otherwise(0)
        )
        .groupBy("month")
        .agg(
            ranked_labels["label"].alias("top_labels"),
            F.sum(prior_count).alias("n_train"),
            F.sum(n).alias("n_holdout"),
            (F.sum(F.when(rank != 1, n).otherwise(0)) / F.sum(n)).alias("error"),
            (F.sum(n * discounted_gain(rank)) / F.sum(n)).alias("ndcg"),
        )
        .filter(F.col("n_train") > 0)
    )


def _collect_first_k(k: int, *fields: Column | str) -> Column:
    return F.slice(F.sort_array(F.collect_list(F.struct(*fields))), 1, k)
