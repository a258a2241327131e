"""Jobs that compute per-user behaviour features and profile the action log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.operators.encoding import Vocabulary, count_levels
from tripcast.operators.measures import (
    Custom,
    DistinctCount,
    Maximum,
    Measure,
    Minimum,
    RowCount,
    SketchedMedian,
    join_measures,
    summarize,
)
from tripcast.operators.profiling import (
    sketch_frequent_levels,
    sketch_distinct_entities,
)
from tripcast.operators.skew import HotKeys
from tripcast.operators.tables import filter_events_by_entities
from tripcast.plans.users import load_cohort_users
from tripcast.sources.files import checkpoint
from tripcast.sources.tables import read_table

LOG_CATEGORIES = ("action", "action_type", "action_detail", "device_type")


def cohort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the action log to cohort users, preserving duplicates."""
    sessions = read_table(spark, data_dir, "sessions")
    return filter_events_by_entities(
        sessions, "user_id", load_cohort_users(spark, data_dir), "id"
    )


def action_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's action count and action type shares."""
    return _summarize_by_user(spark, data_dir, preset.TYPE_MEASURES)


def action_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of selected actions, matched by exact name or substring."""
    return _summarize_by_user(spark, data_dir, preset.ACTION_MEASURES)


def action_detail_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of actions on selected pages and elements."""
    return _summarize_by_user(spark, data_dir, preset.DETAIL_MEASURES)


def booking_signal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of actions associated with a high or low no-booking rate."""
    return _summarize_by_user(
        spark, data_dir, preset.ACTION_SIGNAL_MEASURES + preset.DETAIL_SIGNAL_MEASURES
    )


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distinct device type count and shares of the main device types."""
    return _summarize_by_user(spark, data_dir, preset.DEVICE_MEASURES)


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's minimum, maximum and exact median action duration."""
    return _summarize_by_user(spark, data_dir, preset.DURATION_MEASURES)


def approx_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's median action duration with a sketch, in one pass without sorting."""
    measures = (
        Custom("n_timed", "count(secs_elapsed)"),
        Minimum("secs_elapsed_min", "secs_elapsed"),
        Maximum("secs_elapsed_max", "secs_elapsed"),
        SketchedMedian("secs_elapsed_med", "secs_elapsed"),
    )
    return _summarize_by_user(spark, data_dir, measures)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 58 behaviour measures per cohort user; users without actions get nulls."""
    users = load_cohort_users(spark, data_dir).select("id")
    sessions = read_table(spark, data_dir, "sessions")
    return join_measures(users, "id", sessions, "user_id", preset.SESSION_MEASURES)


def full_action_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort user's action distribution, merging rare actions into one level."""
    sessions = read_table(spark, data_dir, "sessions")
    user_action_counts = sessions.groupBy("user_id", "action").agg(
        F.count("*").alias("n")
    )
    cohort = load_cohort_users(spark, data_dir)
    hot_keys = HotKeys.find(sessions, "user_id")
    cohort_counts = checkpoint(
        filter_events_by_entities(user_action_counts, "user_id", cohort, "id", hot_keys)
    )
    action_totals = count_levels(cohort_counts, ["action"], weight="n")
    vocabulary = Vocabulary.from_tallies(
        action_totals, ["action"], preset.MIN_LEVEL_SHARE
    )
    # Merging rare actions caps each user's window partition at one row per vocabulary level.
    return (
        vocabulary.merge_rare(cohort_counts)
        .groupBy(F.col("user_id").alias("id"), F.col("action").alias("level"))
        .agg(F.sum("n").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("id")))
    )


def duration_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration statistics per action and device to find candidate timing features."""
    sessions = read_table(spark, data_dir, "sessions")
    measures = (
        RowCount("n"),
        DistinctCount("users", "user_id", count_null=False),
        *preset.DURATION_MEASURES,
    )
    keyed_sessions = sessions.withColumn("pair", F.struct("action", "device_type"))
    return summarize(keyed_sessions, "pair", measures).select(
        "pair.*", *[m.name for m in measures]
    )


def approx_users_per_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per action, action type, action detail and device type."""
    sessions = read_table(spark, data_dir, "sessions").filter(F.col("user_id") != "")
    return sketch_distinct_entities(
        sessions, LOG_CATEGORIES, "user_id"
    ).withColumnRenamed("entities", "users")


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find user ids, actions and details that meet the frequency threshold."""
    sessions = read_table(spark, data_dir, "sessions")
    columns = ("user_id", "action", "action_detail")
    return sketch_frequent_levels(sessions, columns, preset.MIN_LEVEL_SHARE)


def _summarize_by_user(
    spark: SparkSession, data_dir: str, measures: Sequence[Measure]
) -> DataFrame:
    return summarize(read_table(spark, data_dir, "sessions"), "user_id", measures)
