"""Jobs that identify the session actions that predict whether a user books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.config import config_to_json
from tripcast.functions.conditions import OneOf
from tripcast.operators.measures import Share
from tripcast.operators.skew import HotKeys, join_spread
from tripcast.operators.tables import melt
from tripcast.plans.users import load_cohort_users, load_labelled_users
from tripcast.sources.files import checkpoint, resolve_output_dir, publish_json
from tripcast.sources.tables import read_table

# Minimum support for an action, as both a count and a percentage of labelled users.
MIN_USERS = 20
MIN_PERCENT_OF_USERS = 1


def action_no_booking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the no-booking rate of labelled users for each action and each action detail.

    ``lift`` is the ratio of that rate to the baseline across all labelled users with sessions.
    """
    sessions = read_table(spark, data_dir, "sessions")
    outcomes = _get_booking_outcomes(load_labelled_users(spark, data_dir))
    active_users = outcomes.join(sessions.select("user_id").distinct(), "user_id")
    baseline_rate = active_users.select(
        F.avg(F.col("never_books").cast("int"))
    ).scalar()
    group_keys = ("column_name", "value")
    actions = melt(
        sessions, ("action", "action_detail"), "string", group_keys, ["user_id"]
    ).dropna()
    hot_keys = HotKeys.find(sessions, "user_id")
    rates = _compute_no_booking_rates(
        join_spread(actions.distinct(), outcomes, "user_id", "inner", hot_keys),
        *group_keys,
    )
    return rates.withColumn("lift", F.try_divide("ndf_rate", baseline_rate))


def refresh_signal_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the three signal action groups from the labels and return each user's group shares.

    The groups are written to ``signal_groups.json`` as measures for a feature configuration.
    """
    sessions = read_table(spark, data_dir, "sessions")
    action_counts = sessions.groupBy("user_id", "action").agg(F.count("*").alias("n"))
    outcomes = _get_booking_outcomes(load_cohort_users(spark, data_dir))
    hot_keys = HotKeys.find(sessions, "user_id")
    cohort_counts = checkpoint(
        join_spread(action_counts, outcomes, "user_id", "inner", hot_keys)
    )

    groups = _select_signal_groups(
        cohort_counts, load_labelled_users(spark, data_dir).count()
    )
    output_root = resolve_output_dir(spark, output_dir, "signal-groups")
    publish_json(spark, f"{output_root}/signal_groups.json", config_to_json(groups))

    shares = [
        (F.sum(F.when(g.condition.test(), F.col("n")).otherwise(0)) / F.sum("n")).alias(
            g.name
        )
        for g in groups
    ]
    return cohort_counts.groupBy(F.col("user_id").alias("id")).agg(*shares)


def _select_signal_groups(
    action_counts: DataFrame, labelled_count: int
) -> tuple[Share, ...]:
    """Select actions with the highest and lowest no-booking rates, using the preset group sizes."""
    user_count = F.col("users")
    rates = _compute_no_booking_rates(action_counts.dropna(), "action").filter(
        (user_count >= MIN_USERS)
        & (100 * user_count >= MIN_PERCENT_OF_USERS * labelled_count)
    )
    high, low, very_low = preset.ACTION_SIGNAL_MEASURES
    max_size = max(
        len(group.condition.values) for group in preset.ACTION_SIGNAL_MEASURES
    )
    highest, lowest = (
        tuple(
            row.action
            for row in rates.orderBy(rate_order, user_count.desc(), "action").take(
                max_size
            )
        )
        for rate_order in (F.desc("ndf_rate"), F.asc("ndf_rate"))
    )
    return tuple(
        Share(group.name, OneOf("action", actions[: len(group.condition.values)]))
        for group, actions in ((high, highest), (low, lowest), (very_low, lowest))
    )


def _get_booking_outcomes(users: DataFrame) -> DataFrame:
    never_books = F.col(preset.LABEL) == preset.NO_BOOKING
    return users.select(F.col("id").alias("user_id"), never_books.alias("never_books"))


def _compute_no_booking_rates(distinct_user_outcomes: DataFrame, *by: str) -> DataFrame:
    user_count = F.count("*")
    ndf_count = F.count_if("never_books")
    return distinct_user_outcomes.groupBy(*by).agg(
        user_count.alias("users"),
        ndf_count.alias("ndf_users"),
        (ndf_count / user_count).alias("ndf_rate"),
    )
