"""Streaming jobs on the action log.

An exact median needs all of a user's durations, and the log can be heavily skewed towards one
account. That is too much for one key in Spark's state store, so state is kept in a ``MeasureStore``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.operators.incremental import MeasureStore
from tripcast.plans.scoring import load_saved_model
from tripcast.plans.users import load_cohort_users
from tripcast.sources.commits import UpsertTable
from tripcast.sources.files import record_or_verify_lineage, resolve_output_dir
from tripcast.streaming.runner import Pace, run_foreach_batch, stream_table


def stream_session_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the 58 behaviour measures of active cohort users in ``session_features``."""
    job_dir = resolve_output_dir(spark, output_dir, "session-features")
    cohort = load_cohort_users(spark, data_dir)
    store = MeasureStore(
        spark, f"{job_dir}/session_features", "id", preset.SESSION_MEASURES, cohort
    )
    actions = stream_table(spark, data_dir, "sessions", pace).withColumnRenamed(
        "user_id", "id"
    )
    run_foreach_batch(actions, store.absorb, job_dir, "session_features", pace)
    return store.read()


def stream_live_rankings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    model_path: str | None = None,
) -> DataFrame:
    """Upsert each new user's top-k predicted countries into ``live_rankings``.

    A user is rescored whenever their profile or one of their actions arrives. Actions that
    arrive before the profile are aggregated immediately and used once the profile is available.
    Restarting with a different model raises an error.
    """
    model = load_saved_model(spark, data_dir, model_path)
    job_dir = resolve_output_dir(spark, output_dir, "live-rankings")
    record_or_verify_lineage(spark, f"{job_dir}/live_rankings_model.json", model.digest)
    profiles = UpsertTable(spark, f"{job_dir}/live_profiles", ["id"])
    behaviour_store = MeasureStore(
        spark, f"{job_dir}/live_behaviour", "id", model.measures
    )
    rankings = UpsertTable(spark, f"{job_dir}/live_rankings", ["id"])

    users = preset.COHORT.select(stream_table(spark, data_dir, "test_users", pace))
    actions = stream_table(spark, data_dir, "sessions", pace).withColumnRenamed(
        "user_id", "id"
    )
    is_profile = F.isnotnull(preset.COHORT.column)

    def update_rankings(batch_name: str, batch_df: DataFrame) -> None:
        profiles.commit(batch_name, batch_df.filter(is_profile).select(users.columns))
        behaviour_store.absorb(
            batch_name, batch_df.filter(~is_profile).select(actions.columns)
        )
        updated_ids = (
            profiles.read_commit(batch_name)
            .select("id")
            .union(behaviour_store.touched_by(batch_name))
        )
        features_df = profiles.lookup(updated_ids).join(
            behaviour_store.read(updated_ids), "id", "left"
        )
        ranking_df = model.rank(features_df, ["id", "sessions_nb"], preset.TOP_K)
        rankings.commit(batch_name, ranking_df)

    combined_df = users.unionByName(actions, allowMissingColumns=True)
    run_foreach_batch(combined_df, update_rankings, job_dir, "live_rankings", pace)
    return rankings.read().select(
        "id",
        "sessions_nb",
        F.col("top_labels").alias("top_countries"),
        F.get("top_scores", 0).alias("top_probability"),
    )
