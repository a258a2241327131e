"""Jobs that train the destination model and generate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.boosting.settings import BoostSettings
from tripcast.boosting.training import load_saved_rounds
from tripcast.operators.features import as_feature_table
from tripcast.operators.measures import summarize
from tripcast.operators.ranking import explode_ranking
from tripcast.plans.feature_tables import stored_features
from tripcast.plans.workspace import Workspace
from tripcast.sources.digests import digest, compute_table_digest
from tripcast.sources.files import checkpoint, resolve_output_dir
from tripcast.sources.tables import read_table, create_local_table


def train_destination_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_version: str = preset.FEATURE_VERSION,
    model_version: str = preset.MODEL_VERSION,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Fit and save the boosted-tree model of first booking country; return its nodes."""
    workspace = _prepare_feature_workspace(
        spark, data_dir, output_dir, feature_version, model_version
    )
    workspace.train(settings)
    return spark.read.parquet(f"{workspace.model_path}/nodes").select(
        "round_no",
        F.col("label").alias("country"),
        "node_no",
        "feature",
        "threshold",
        "missing_left",
        "gain",
        "leaf_value",
        "cover",
    )


def train_and_write_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_version: str = preset.FEATURE_VERSION,
    model_version: str = preset.MODEL_VERSION,
    settings: BoostSettings = BoostSettings(),
    k: int = preset.TOP_K,
) -> DataFrame:
    """Train the model and write each test user's top ``k`` countries to the submission CSV."""
    workspace = _prepare_feature_workspace(
        spark, data_dir, output_dir, feature_version, model_version
    )
    workspace.train(settings)
    return explode_ranking(workspace.submit(k), ["id"], "country", "probability")


def trained_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train the model and rank features by their share of the total split gain."""
    workspace = _prepare_feature_workspace(spark, data_dir, output_dir)
    workspace.train(settings)
    return spark.read.parquet(f"{workspace.model_path}/importance")


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
    stop_after: int = 10,
) -> DataFrame:
    """Train to round ``stop_after``, resume from the checkpoint and return the training log."""
    workspace = _prepare_feature_workspace(spark, data_dir, output_dir)
    workspace.train(settings, stop_after)
    workspace.train(settings)
    log_rows = [
        (
            saved.round_no,
            saved.run_no,
            saved.quality.rows,
            saved.quality.error,
            saved.quality.log_loss,
        )
        for saved in load_saved_rounds(spark, workspace.progress_path)
    ]
    schema = "round_no int, run_no int, n_train bigint, train_error double, train_log_loss double"
    return create_local_table(spark, log_rows, schema)


def submission_for_other_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = "signup_app",
    k: int = 3,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Predict a profile column from session features for users with no training profile."""
    sessions = read_table(spark, data_dir, "sessions")
    measures = summarize(sessions, "user_id", preset.SESSION_MEASURES)
    labels = read_table(spark, data_dir, "train_users").select(
        F.col("id").alias("user_id"), label
    )
    features = checkpoint(measures.join(labels, "user_id", "left"))
    workspace = Workspace(
        spark, resolve_output_dir(spark, output_dir, "other-target"), label, label
    )
    return train_and_submit(features, "user_id", label, k, workspace, settings)


def train_and_submit(
    rows: DataFrame,
    key: str,
    label: str,
    k: int,
    workspace: Workspace,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train on a feature table's labelled rows and rank the top ``k`` classes for unlabelled rows.

    All numeric and boolean columns except ``key`` and ``label`` are used as features. Saves the
    model and the submission, which uses those two column names as its header.
    Returns (key, rank, label, probability).
    """
    origin = {"rows": digest([rows.columns, key, label, compute_table_digest(rows)])}
    workspace.store_features(lambda: as_feature_table(rows, key, label), origin)
    workspace.train(settings)
    return explode_ranking(workspace.submit(k), [key], label, "probability")


def _prepare_feature_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None, *versions: str
) -> Workspace:
    workspace = Workspace(
        spark, resolve_output_dir(spark, output_dir, "training"), *versions
    )
    stored_features(spark, data_dir, workspace.root, workspace.feature_version)
    return workspace
