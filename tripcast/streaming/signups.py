"""Streaming jobs on new accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.operators.cleaning import apply_rules
from tripcast.operators.encoding import flag_rare_levels, count_levels
from tripcast.operators.features import prepare_entities
from tripcast.operators.ranking import explode_ranking
from tripcast.operators.tables import stack
from tripcast.plans.scoring import load_saved_model
from tripcast.plans.users import (
    USER_TABLES,
    load_labelled_users,
    format_users_for_report,
)
from tripcast.sources.files import record_or_verify_lineage, resolve_output_dir
from tripcast.sources.tables import read_table
from tripcast.streaming.runner import Pace, append_stream, stream_table, upsert_stream

RAW_CATEGORIES = (
    "signup_method",
    "signup_app",
    "site_language",
    "referral_channel",
    "referral_campaign",
    "first_device_type",
    "first_browser",
)


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each modelled user's cleaned profile and calendar features to ``user_features``."""
    users = _stream_signups(spark, data_dir, pace)
    holidays = read_table(spark, data_dir, "holiday_calendar")
    features_df = format_users_for_report(
        prepare_entities(users, preset.FEATURES, holidays)
    )
    age_columns = [name for rule in preset.AGE_RULES for name in rule.columns()]
    leading_columns = [
        "id",
        "age",
        *age_columns,
        "gender",
        "signup_flow_factor",
        "first_browser_adj",
    ]
    derived_columns = [
        name
        for name in features_df.columns
        if name not in {*users.columns, *leading_columns}
    ]
    job_dir = resolve_output_dir(spark, output_dir, "user-features")
    return append_stream(
        features_df.select(*leading_columns, *derived_columns),
        job_dir,
        "user_features",
        pace,
    )


def stream_daily_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert user counts by first-activity date into ``daily_cohort``. Late data is never dropped."""
    users = apply_rules(
        preset.COHORT.select(_stream_signups(spark, data_dir, pace)), preset.DATE_RULES
    )
    first_active_date = F.to_date("first_active")
    daily_counts = users.groupBy(first_active_date.alias("first_active_date")).agg(
        F.count("*").alias("users"),
        F.count_if(preset.MOBILE_SIGNUP.test()).alias("mobile_users"),
        F.count_if(~F.col("age").between(*preset.PLAUSIBLE_AGES)).alias(
            "wrong_age_users"
        ),
        F.count_if(F.col("date_account_created") > first_active_date).alias(
            "delayed_users"
        ),
    )
    job_dir = resolve_output_dir(spark, output_dir, "daily-cohort")
    return upsert_stream(
        daily_counts, ["first_active_date"], job_dir, "daily_cohort", pace
    )


def stream_level_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update ``level_counts`` for new users to detect category drift that makes the encoder stale.

    A level is ``rising`` if it is common among new users but was rare in training, and ``fading``
    in the opposite case. Each new user shifts the rarity threshold, so it is applied at read time.
    """
    key_columns = ["column_name", "level"]
    new_users = preset.COHORT.select(stream_table(spark, data_dir, "test_users", pace))
    job_dir = resolve_output_dir(spark, output_dir, "level-counts")
    current_counts = upsert_stream(
        count_levels(new_users, RAW_CATEGORIES),
        key_columns,
        job_dir,
        "level_counts",
        pace,
    )
    train_counts = count_levels(load_labelled_users(spark, data_dir), RAW_CATEGORIES)
    current_counts = flag_rare_levels(current_counts, preset.MIN_LEVEL_SHARE).alias(
        "now"
    )
    train_counts = flag_rare_levels(train_counts, preset.MIN_LEVEL_SHARE).alias("then")

    join_conditions = [
        F.col(f"now.{name}").eqNullSafe(F.col(f"then.{name}")) for name in key_columns
    ]
    is_common = ~F.col("now.is_rare")
    was_common = ~F.col("then.is_rare")
    status = (
        F.when(is_common & was_common, "common")
        .when(is_common, "rising")
        .when(was_common, "fading")
        .otherwise("rare")
    )
    return current_counts.join(train_counts, join_conditions, "left").select(
        "now.column_name",
        "now.level",
        "now.n",
        F.zeroifnull("then.n").alias("train_n"),
        status.alias("status"),
    )


def stream_rank_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    model_path: str | None = None,
) -> DataFrame:
    """Append each new user's top-k predicted countries to ``first_rankings``, using only profile data."""
    model = load_saved_model(spark, data_dir, model_path)
    users = preset.COHORT.select(stream_table(spark, data_dir, "test_users", pace))
    null_measure = F.lit(None).cast("double")
    profile_only_df = users.withColumns(
        {measure.name: null_measure for measure in model.measures}
    )
    ranking_df = model.rank(profile_only_df, ["id"], preset.TOP_K)
    exploded_df = explode_ranking(ranking_df, ["id"], "country", "probability")
    job_dir = resolve_output_dir(spark, output_dir, "new-users")
    record_or_verify_lineage(
        spark, f"{job_dir}/first_rankings_model.json", model.digest
    )
    return append_stream(exploded_df, job_dir, "first_rankings", pace)


def _stream_signups(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stack(*(stream_table(spark, data_dir, name, pace) for name in USER_TABLES))
