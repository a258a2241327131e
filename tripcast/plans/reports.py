"""Reports on input data quality, monthly cohorts and typical value pairs, used to guide a build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.functions.columns import flag
from tripcast.functions.dates import month_label
from tripcast.operators.cleaning import apply_rules
from tripcast.operators.skew import join_spread
from tripcast.plans.behaviour import LOG_CATEGORIES
from tripcast.plans.users import USER_TABLES, load_all_users, stack_users
from tripcast.sources.files import checkpoint
from tripcast.sources.tables import read_validated_table, read_table

# Column pairs to profile, each with the rule that defines its typical value combinations.
_COLUMN_PAIRS = {
    "method_flow": ("signup_method", "signup_flow", preset.TYPICAL_FLOW),
    "app_device": ("signup_app", "first_device_type", preset.TYPICAL_APP),
    "device_browser": (
        "first_device_type",
        "first_browser_adj",
        preset.UNUSUAL_BROWSER,
    ),
}


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a build would drop, null out or double-count.

    Raises ``SchemaError`` if a required column is missing or has the wrong type.
    """
    for name in USER_TABLES:
        read_validated_table(spark, data_dir, name)
    sessions = read_validated_table(spark, data_dir, "sessions")
    users = stack_users(spark, data_dir)
    return _check_users(users).unionByName(_check_sessions(sessions, users))


def monthly_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users, labels and session coverage by first active month, to pick the cohort start."""
    users = apply_rules(load_all_users(spark, data_dir), preset.DATE_RULES)
    sessions_by_user = read_table(spark, data_dir, "sessions").groupBy(
        F.col("user_id").alias("id")
    )
    # N actions yield fewer than sqrt(2N) distinct counts, which bounds each month's histogram size.
    action_histogram = (
        users.join(sessions_by_user.agg(F.count("*").alias("actions")), "id", "left")
        .groupBy(month_label(F.col("first_active")).alias("month"), "actions")
        .agg(
            F.count("*").alias("users"),
            F.count(preset.LABEL).alias("labelled"),
            F.count_if(F.col(preset.LABEL) == preset.NO_BOOKING).alias("never_book"),
        )
    )
    return action_histogram.groupBy("month").agg(
        F.sum("users").alias("users"),
        F.sum("labelled").alias("labelled"),
        F.sum(F.when(F.isnotnull("actions"), F.col("users")).otherwise(0)).alias(
            "with_sessions"
        ),
        F.sum(F.zeroifnull("actions") * F.col("users")).alias("actions"),
        F.percentile("actions", 0.5, F.col("users")).alias("median_actions"),
        F.try_divide(F.sum("never_book"), F.sum("labelled")).alias("ndf_share"),
    )


def usual_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence frequencies for method/flow, app/device and device/browser pairs.

    ``typical`` shows how the cleaning rules classify each pair, alongside its observed frequency.
    """
    users = apply_rules(load_all_users(spark, data_dir), [preset.BROWSER_FAMILIES])
    pair_structs = [
        F.struct(
            F.lit(name).alias("pair"),
            F.col(left).alias("left_value"),
            F.col(right).cast("string").alias("right_value"),
            flag(rule.matches()).alias("typical"),
        )
        for name, (left, right, rule) in _COLUMN_PAIRS.items()
    ]
    pair_counts = checkpoint(
        users.select(F.inline(F.array(*pair_structs)))
        .groupBy("pair", "left_value", "right_value", "typical")
        .agg(F.count("*").alias("users"))
        .withColumn("tier", F.struct("pair", "left_value", "users"))
    )
    # A left value can pair with any number of right values but has at most sqrt(2N) distinct user
    # counts (tiers), so window over those to bound the partition size.
    left_window = Window.partitionBy("tier.pair", "tier.left_value")
    higher_ranked_count = F.sum("count").over(
        left_window.orderBy(F.desc("tier.users"))
    ) - F.col("count")
    left_total = F.sum(F.col("count") * F.col("tier.users")).over(left_window)
    share = F.col("tier.users") / left_total
    rank = (higher_ranked_count + 1).cast("int")
    tier_stats = (
        pair_counts.groupBy("tier")
        .count()
        .select("tier", share.alias("share"), rank.alias("rank"))
    )
    return join_spread(pair_counts, tier_stats, "tier", "inner").select(
        "pair", "left_value", "right_value", "users", "share", "rank", "typical"
    )


def _check_users(users: DataFrame) -> DataFrame:
    first_active_date = F.to_date("first_active")
    created_date = F.col("date_account_created")
    is_train = F.col("source") == "train_users"
    failure_conditions = {
        "bad_first_active": first_active_date.isNull(),
        "before_cohort": first_active_date < F.lit(preset.COHORT.start),
        "bad_created_date": created_date.isNull(),
        "created_before_active": created_date < first_active_date,
        "missing_age": F.isnull("age"),
        "wrong_age": ~F.col("age").between(*preset.PLAUSIBLE_AGES),
    }
    row_count = F.count("*")
    checks = {
        name: (row_count, F.count_if(condition))
        for name, condition in failure_conditions.items()
    }
    checks["repeated_id"] = (row_count, row_count - F.count_distinct(F.struct("id")))
    checks["missing_label"] = (
        F.count_if(is_train),
        F.count_if(is_train & F.isnull(preset.LABEL)),
    )
    return _build_check_report(apply_rules(users, preset.DATE_RULES), checks)


def _check_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Run all session checks in one scan by grouping duplicate rows, then aggregating per user."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")))

    user_id = F.col("user_id")
    has_null_category = F.greatest(*[F.isnull(name) for name in LOG_CATEGORIES])
    row_checks = {
        "null_category": count_rows_where(has_null_category),
        "missing_duration": count_rows_where(F.isnull("secs_elapsed")),
        "negative_duration": count_rows_where(F.col("secs_elapsed") < 0),
        "repeated_row": F.sum("n") - F.count("*"),
    }
    known_users = users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("known")
    ).distinct()
    counts_by_user = (
        sessions.groupBy(user_id, *LOG_CATEGORIES, "secs_elapsed")
        .agg(F.count("*").alias("n"))
        .groupBy(user_id)
        .agg(
            F.sum("n").alias("n"),
            *[failed.alias(name) for name, failed in row_checks.items()],
        )
        .join(known_users, "user_id", "left")
    )
    failures = {name: F.sum(name) for name in row_checks}
    failures["blank_user"] = count_rows_where(user_id.isNull() | (user_id == ""))
    failures["unknown_user"] = count_rows_where((user_id != "") & F.isnull("known"))
    return _build_check_report(
        counts_by_user,
        {name: (F.sum("n"), failed) for name, failed in failures.items()},
    )


def _build_check_report(
    rows: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(checked).alias("checked"),
            F.zeroifnull(failed).alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return rows.agg(F.array(*check_structs).alias("lines")).select(F.inline("lines"))
