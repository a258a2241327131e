"""Shuffle-free user profile jobs: union, cohort selection, cleaning and calendar features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.operators.calendar import OPTIONAL_PARTS
from tripcast.operators.cleaning import Rule, apply_rules
from tripcast.operators.features import prepare_entities
from tripcast.operators.tables import melt, stack
from tripcast.sources.tables import read_table

USER_TABLES = ("train_users", "test_users")
DATE_COLUMNS = ("date_account_created", "first_active_date")


def load_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw train and test users, excluding the column that leaks the label."""
    return stack_users(spark, data_dir).drop("source")


def load_cohort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw users in the modelling cohort, both labelled and unlabelled."""
    return preset.COHORT.select(load_all_users(spark, data_dir))


def load_labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw cohort users that have a destination label."""
    users = read_table(spark, data_dir, "train_users").drop(preset.LEAKAGE_COLUMN)
    return preset.COHORT.select(users).filter(F.isnotnull(preset.LABEL))


def load_unlabelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw cohort users that have no destination label."""
    return load_cohort_users(spark, data_dir).filter(F.isnull(preset.LABEL))


def format_users_for_report(prepared_users: DataFrame) -> DataFrame:
    """Cast weekday columns to integers and drop the date columns for reporting."""
    weekdays = {
        f"{name}_wday": F.col(f"{name}_wday").cast("int") for name in DATE_COLUMNS
    }
    return prepared_users.withColumns(weekdays).drop(*DATE_COLUMNS)


def stack_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test users so that both get the same encoding."""
    train, test = (
        read_table(spark, data_dir, name).withColumn("source", F.lit(name))
        for name in USER_TABLES
    )
    return stack(train, test).drop(preset.LEAKAGE_COLUMN)


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select users that meet the cohort cutoff date and parse their date columns."""
    return apply_rules(load_cohort_users(spark, data_dir), preset.DATE_RULES).select(
        "id",
        "first_active",
        F.to_date("first_active").alias("first_active_date"),
        "date_account_created",
        preset.LABEL,
    )


def repair_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible ages, convert birth years to ages and set invalid values to null."""
    return _derive_columns(
        load_all_users(spark, data_dir), preset.AGE_RULES, also=["age"]
    )


def signup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize gender and flag mobile signups and typical signup patterns."""
    return _derive_columns(
        load_all_users(spark, data_dir), preset.SIGNUP_RULES, also=["gender"]
    )


def device_browser_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive first-device flags, the browser family and a flag for atypical combinations."""
    return _derive_columns(load_all_users(spark, data_dir), preset.DEVICE_RULES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace both user dates with time, weekday, holiday, season and date-difference features."""
    dates = load_all_users(spark, data_dir).select(
        "id", "date_account_created", preset.COHORT.column
    )
    config = replace(preset.FEATURES, label=None, rules=preset.DATE_RULES)
    holidays = read_table(spark, data_dir, "holiday_calendar")
    return format_users_for_report(prepare_entities(dates, config, holidays))


def extended_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date parts that are disabled by default, one row per user and date column."""
    cohort = select_cohort(spark, data_dir)
    dates = melt(cohort, DATE_COLUMNS, "date", ("date_column", "date"), keep=["id"])
    part_names = ("year", "quarter", "month", "week", "day", "yday", "is_missing")
    parts = [OPTIONAL_PARTS[name](F.col("date")).alias(name) for name in part_names]
    return dates.select("id", "date_column", *parts)


def _derive_columns(
    users: DataFrame, rules: Sequence[Rule], also: Sequence[str] = ()
) -> DataFrame:
    cleaned = apply_rules(users, rules)
    derived_columns = [name for name in cleaned.columns if name not in users.columns]
    return cleaned.select("id", *also, *derived_columns)
