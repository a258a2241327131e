"""Feature importance for tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_feature_importance(splits_df: DataFrame) -> DataFrame:
    """Return each feature's fraction of total ``gain``, ``cover`` and split count, ranked by gain.

    ``splits_df`` has one row per split, with the columns feature, gain and cover.
    """
    # Decimal sums are independent of row order, so equal gains tie exactly.
    totals_df = splits_df.groupBy("feature").agg(
        F.sum(F.col("gain").cast("decimal(38, 15)")).cast("double").alias("gain"),
        F.sum("cover").alias("cover"),
        F.count("*").alias("frequency"),
    )
    # The unpartitioned window holds only one row per model feature.
    rank_window = Window.orderBy(F.desc("gain"), "feature")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fractions = [
        F.try_divide(F.col(name), F.sum(name).over(total_window)).alias(name)
        for name in ("gain", "cover", "frequency")
    ]
    return totals_df.select(
        "feature", *fractions, F.row_number().over(rank_window).alias("rank")
    )
