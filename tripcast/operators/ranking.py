"""Top-k class rankings per entity and their evaluation metrics.

A ranking has one row per entity, with two arrays ordered from best to worst: ``top_labels`` and
``top_scores``. Storing them as array columns lets ranking run without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.functions.ranking import decode_label, discounted_gain, label_rank, top_k


def rank_classes(df: DataFrame, classes: Sequence[str], k: int) -> DataFrame:
    """Add each row's top ``k`` classes by ``margins``, along with their ``probabilities``.

    Ties go to the class with the lower index.
    """
    if k < 1:
        raise ValueError("a list holds at least one class")
    top_ids = F.col("_top")
    ranking = {
        "top_labels": F.transform(
            top_ids, lambda class_id: decode_label(class_id, classes)
        ),
        "top_scores": F.transform(
            top_ids, lambda class_id: F.get("probabilities", class_id)
        ),
    }
    return (
        df.withColumn("_top", top_k(F.col("margins"), k))
        .withColumns(ranking)
        .drop("_top")
    )


def explode_ranking(
    ranking: DataFrame, keep: Sequence[str], label: str, score: str
) -> DataFrame:
    """Explode to one row per entity and 1-based ``rank``.

    Each entity's rows remain contiguous and in rank order.
    """
    passthrough_columns = [named(name) for name in keep]
    exploded_df = ranking.select(
        *passthrough_columns,
        "top_scores",
        F.posexplode("top_labels").alias("_place", label),
    )
    return exploded_df.select(
        *passthrough_columns,
        (F.col("_place") + 1).alias("rank"),
        named(label),
        F.get("top_scores", F.col("_place")).alias(score),
    )


def true_rank(label: str) -> Column:
    """Return the 1-based rank of the true label in ``top_labels``, or 0 if it is absent."""
    return label_rank(named(label).cast("string"), F.col("top_labels"))


def evaluate_ranking(
    ranking: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count (``rows``), top-1 ``error`` and mean ``ndcg`` per group."""
    rank = true_rank(label)
    return ranking.groupBy(*map(named, by)).agg(
        F.count("*").alias("rows"),
        F.avg((rank != 1).cast("int")).alias("error"),
        F.avg(discounted_gain(rank)).alias("ndcg"),
    )


def compute_ndcg_at_k(ranking: DataFrame, label: str, max_k: int) -> DataFrame:
    """Return (k, rows, hits, ndcg) for each cutoff k from 1 to ``max_k``."""
    rank = F.col("rank")
    metrics_at_k = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("rows"),
            F.count_if(rank.between(1, k)).alias("hits"),
            F.avg(discounted_gain(F.when(rank <= k, rank))).alias("ndcg"),
        )
        for k in range(1, max_k + 1)
    ]
    ranks = ranking.select(true_rank(label).alias("rank"))
    return ranks.agg(F.array(*metrics_at_k).alias("lengths")).select(
        F.inline("lengths")
    )


def compute_confusion_matrix(ranking: DataFrame, label: str) -> DataFrame:
    """Count ``rows`` per (actual, predicted) pair, with the pair's share of each class total."""
    predicted = F.get("top_labels", 0).alias("predicted")
    pairs = ranking.groupBy(named(label).alias("actual"), predicted).agg(
        F.count("*").alias("rows")
    )
    return pairs.withColumns(
        {
            f"share_of_{axis}": F.col("rows")
            / F.sum("rows").over(Window.partitionBy(axis))
            for axis in ("actual", "predicted")
        }
    )
