"""Jobs that score users with a saved model, evaluate its rankings and refit it.

The model defaults to the ``saved_model`` table in the data directory. Set ``model_path`` to use
another node table or a trained model directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.boosting.explanation import explain_top_class
from tripcast.boosting.importance import compute_feature_importance
from tripcast.boosting.model import Model
from tripcast.boosting.refit import refit_leaves
from tripcast.functions.columns import string_array
from tripcast.functions.dates import month_label, parse_packed_timestamp
from tripcast.functions.ranking import encode_label
from tripcast.operators.ranking import (
    compute_confusion_matrix,
    compute_ndcg_at_k,
    evaluate_ranking,
    explode_ranking,
)
from tripcast.operators.tables import melt
from tripcast.plans.saved_model import SavedModel, TrainedModel
from tripcast.plans.users import (
    load_cohort_users,
    load_labelled_users,
    load_unlabelled_users,
)
from tripcast.sources.files import exists, resolve_output_dir, publish_table
from tripcast.sources.submission import publish_ranking
from tripcast.sources.tables import read_table, create_local_table, get_table_path


def load_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> SavedModel:
    """Load the model at ``model_path``, defaulting to the ``saved_model`` table in ``data_dir``."""
    if _is_trained_model(spark, model_path):
        holidays = read_table(spark, data_dir, "holiday_calendar")
        return TrainedModel(Model.load(spark, model_path), holidays)
    return SavedModel.load(spark, model_path or get_table_path(data_dir, "saved_model"))


def saved_model_probabilities(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the margin and probability of each country for every user in the cohort."""
    model = load_saved_model(spark, data_dir, model_path)
    users = model.measure(
        load_cohort_users(spark, data_dir), read_table(spark, data_dir, "sessions")
    )
    country_scores = F.arrays_zip(
        string_array(model.forest.classes).alias("country"),
        F.col("margins").alias("margin"),
        F.col("probabilities").alias("probability"),
    )
    return model.forest.score(model.inputs(users, ["id"])).select(
        "id", F.inline(country_scores)
    )


def submission_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    k: int = preset.TOP_K,
) -> DataFrame:
    """Rank the top ``k`` countries for each unlabelled user and write ``submission/csv``."""
    model = load_saved_model(spark, data_dir, model_path)
    sessions = read_table(spark, data_dir, "sessions")
    ranking = model.rank(
        model.measure(load_unlabelled_users(spark, data_dir), sessions), ["id"], k
    )
    published = publish_ranking(
        ranking, f"{resolve_output_dir(spark, output_dir, 'scoring')}/submission"
    )
    return explode_ranking(published, ["id"], "country", "probability")


def explain_top_country(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute feature contributions to the margin of each unlabelled user's top country."""
    model = load_saved_model(spark, data_dir, model_path)
    sessions = read_table(spark, data_dir, "sessions")
    inputs = model.inputs(
        model.measure(load_unlabelled_users(spark, data_dir), sessions), ["id"]
    )
    contributions = explain_top_class(model.forest, model.covers, inputs)
    return contributions.withColumnRenamed("label", "country")


def saved_model_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    model_version: str = preset.MODEL_VERSION,
) -> DataFrame:
    """Compute feature importance and publish it under ``model_version``."""
    if _is_trained_model(spark, model_path):
        nodes = load_saved_model(spark, data_dir, model_path).nodes
    else:
        nodes = spark.read.parquet(
            model_path or get_table_path(data_dir, "saved_model")
        )
    output_root = resolve_output_dir(spark, output_dir, "importance")
    importance = compute_feature_importance(nodes.filter(~F.col("is_leaf")))
    return publish_table(importance, f"{output_root}/models/{model_version}/importance")


def multiclass_error(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the top-1 error rate on labelled users after each boosting round."""
    model, users = _load_model_and_labelled_features(spark, data_dir, model_path)
    forest = model.forest
    labelled = users.withColumn(
        "label", encode_label(F.col(preset.LABEL), forest.classes)
    )
    is_misclassified = ~F.col("leader").eqNullSafe(F.col("label"))
    counts = (
        forest.leaders_by_round(model.inputs(labelled, ["label"]))
        .select("label", F.posexplode("leaders").alias("place", "leader"))
        .groupBy("place")
        .agg(F.count("*").alias("users"), F.count_if(is_misclassified).alias("wrong"))
    )
    rounds = create_local_table(
        spark, enumerate(forest.rounds), "place int, round_no int"
    )
    return (
        rounds.join(counts, "place", "left")
        .fillna(0)
        .select(
            "round_no", "users", "wrong", F.try_divide("wrong", "users").alias("error")
        )
    )


def ndcg_at_k(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute NDCG@k on labelled users for each k from 1 to 5."""
    model, users = _load_model_and_labelled_features(spark, data_dir, model_path)
    ranking = model.rank(users, [preset.LABEL], preset.TOP_K)
    scores = compute_ndcg_at_k(ranking, preset.LABEL, preset.TOP_K)
    return scores.withColumnRenamed("rows", "users")


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted countries."""
    model, users = _load_model_and_labelled_features(spark, data_dir, model_path)
    matrix = compute_confusion_matrix(
        model.rank(users, [preset.LABEL], 1), preset.LABEL
    )
    return matrix.withColumnRenamed("rows", "users")


def ranking_quality_by_segment(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute error and NDCG by month, signup app, first device and session availability."""
    model, users = _load_model_and_labelled_features(spark, data_dir, model_path)
    derived_columns = {
        "month": month_label(parse_packed_timestamp(F.col(preset.COHORT.column))),
        "has_sessions": F.when(F.isnull("sessions_nb"), "no").otherwise("yes"),
    }
    dimensions = [*derived_columns, "signup_app", "first_device_type"]
    keep_columns = [preset.LABEL, *dimensions]
    ranking = model.rank(users.withColumns(derived_columns), keep_columns, preset.TOP_K)
    group_keys = ("dimension", "segment")
    segments = melt(
        ranking, dimensions, "string", group_keys, keep=[preset.LABEL, "top_labels"]
    )
    return evaluate_ranking(segments, preset.LABEL, by=group_keys).withColumnRenamed(
        "rows", "users"
    )


def refit_saved_model_leaves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    model_version: str = f"{preset.MODEL_VERSION}_refit",
) -> DataFrame:
    """Refit leaf values on the current labels without changing the tree structure.

    The refitted node table is saved under ``model_version`` and can be loaded via ``model_path``.
    """
    if _is_trained_model(spark, model_path):
        raise ValueError(
            "only a table of nodes can be refitted; train a new version instead"
        )
    model, users = _load_model_and_labelled_features(spark, data_dir, model_path)
    leaves = refit_leaves(
        model.forest, model.inputs(users, [preset.LABEL]), preset.LABEL
    )
    refitted = leaves.select("node_id", F.struct("cover", "leaf_value").alias("new"))
    nodes = (
        model.nodes.join(refitted, "node_id", "left")
        .withColumns(
            {name: F.coalesce(f"new.{name}", name) for name in ("cover", "leaf_value")}
        )
        .drop("new")
    )
    output_root = resolve_output_dir(spark, output_dir, "refit")
    publish_table(nodes, f"{output_root}/models/{model_version}/nodes")
    return leaves.withColumnsRenamed({"label": "country", "rows": "users"})


def _is_trained_model(spark: SparkSession, model_path: str | None) -> bool:
    return bool(model_path) and exists(spark, f"{model_path}/model.json")


def _load_model_and_labelled_features(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> tuple[SavedModel, DataFrame]:
    model = load_saved_model(spark, data_dir, model_path)
    sessions = read_table(spark, data_dir, "sessions")
    return model, model.measure(load_labelled_users(spark, data_dir), sessions)
