"""Baseline jobs that rank countries without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast import preset
from tripcast.operators.baselines import backtest_frequencies, rank_by_segment
from tripcast.operators.cleaning import apply_rules
from tripcast.operators.ranking import explode_ranking
from tripcast.plans.users import load_labelled_users, load_unlabelled_users
from tripcast.sources.files import resolve_output_dir
from tripcast.sources.submission import publish_ranking


def segment_frequency_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment: str = "first_device_type",
    k: int = preset.TOP_K,
) -> DataFrame:
    """Rank countries for each unlabelled user by label frequency within the user's segment.

    The ranking is also written as a submission to ``segment_submission/csv``.
    """
    labelled = load_labelled_users(spark, data_dir)
    unlabelled = load_unlabelled_users(spark, data_dir)
    ranking = rank_by_segment(labelled, unlabelled, segment, preset.LABEL, k)
    output_root = resolve_output_dir(spark, output_dir, "segment-ranking")
    published_ranking = publish_ranking(ranking, f"{output_root}/segment_submission")
    return explode_ranking(published_ranking, ["id"], "country", "segment_share")


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a class-frequency baseline on each month's new users, fitted on earlier months."""
    users = apply_rules(load_labelled_users(spark, data_dir), preset.DATE_RULES)
    scores = backtest_frequencies(users, "first_active", preset.LABEL, preset.TOP_K)
    return scores.withColumnRenamed("top_labels", "top_countries")
