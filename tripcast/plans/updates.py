"""Build a new version of the feature tables from newly arrived users and actions."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.functions.columns import named
from tripcast.operators.features import SPLIT_COLUMN, FeatureTable, build_features
from tripcast.operators.upsert import upsert
from tripcast.plans.deliveries import CsvInput
from tripcast.plans.feature_tables import stored_features
from tripcast.plans.users import load_all_users
from tripcast.plans.workspace import Workspace
from tripcast.session import run_concurrently
from tripcast.sources.digests import digest, compute_table_digest
from tripcast.sources.files import exists, resolve_output_dir, materialize_table
from tripcast.sources.tables import read_table


def update_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    feature_version: str = preset.FEATURE_VERSION,
    new_version: str | None = None,
) -> DataFrame:
    """Publish features that include a CSV batch and late-arriving sessions, and return the diff.

    The cohort, split and rare levels depend on all users, so the new version is a full rebuild
    and the old one is left unchanged. The default version name includes a digest of the input:
    rerunning a batch reuses its version, while a different batch gets a new one. Returns one row
    per user in either version, with the new numeric features ordered by name.
    """
    output_root = resolve_output_dir(spark, output_dir, "feature-update")
    old_version_exists = exists(
        spark, Workspace(spark, output_root, feature_version).features_path
    )
    csv_input = CsvInput(spark, data_dir, csv_dir)
    late_sessions = read_table(spark, data_dir, "late_sessions").drop("delivered_on")

    @cache
    def build_updated_features() -> FeatureTable:
        profiles, actions = csv_input.load_both(output_root)
        merged = upsert(
            load_all_users(spark, data_dir),
            profiles.filter("id != ''"),
            "id",
            "line_id",
        )
        sessions = read_table(spark, data_dir, "sessions")
        all_sessions = sessions.unionByName(late_sessions).union(
            actions.select(sessions.columns)
        )
        holidays = read_table(spark, data_dir, "holiday_calendar")
        users = materialize_table(merged.drop("line_id", "change"))
        return build_features(users, all_sessions, preset.FEATURES, holidays)

    def prepare_update() -> list[str]:
        digests = [csv_input.digest, compute_table_digest(late_sessions)]
        if not old_version_exists:
            # Both versions are needed, so build them concurrently. The old one is published first.
            build_updated_features()
        return digests

    load_or_build_old = partial(
        stored_features, spark, data_dir, output_root, feature_version
    )
    old_table, input_digests = run_concurrently(
        spark, load_or_build_old, prepare_update
    )
    origin = {"update": digest([old_table.origin, *input_digests])}
    workspace = Workspace(
        spark, output_root, new_version or f"{feature_version}_{origin['update']}"
    )
    new_table = workspace.store_features(build_updated_features, origin)
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("changed")
    )
    joined = _select_row_contents(old_table, "old").join(
        _select_row_contents(new_table, "new"), "id", "full"
    )
    return joined.select("id", change_type.alias("change"), "new.*")


def _select_row_contents(table: FeatureTable, name: str) -> DataFrame:
    features = F.array(
        *[named(column).cast("double") for column in table.layout.numeric]
    )
    row_struct = F.struct(
        SPLIT_COLUMN, preset.LABEL, features.alias("features"), "indicators"
    )
    return table.listed().select("id", row_struct.alias(name))
