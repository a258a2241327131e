"""Jobs that evaluate ranking quality on unseen users for model tuning and feature selection.

Except in cross-validation, users from the last labelled quarter are held out, because the users
to be scored are also newer than all training users. Compared models share passes over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.boosting.booster import FitSpec, RankingMetrics, TrainingSet
from tripcast.boosting.model import Model
from tripcast.boosting.settings import BoostSettings
from tripcast.boosting.training import (
    find_best_round,
    fit_models,
    held_out_quality,
    compute_learning_curve,
)
from tripcast.functions.ranking import discounted_gain, encode_label
from tripcast.operators.features import FeatureTable, assemble_features
from tripcast.operators.labels import sort_classes_by_frequency, class_counts
from tripcast.operators.measures import summarize
from tripcast.operators.ranking import rank_classes, true_rank
from tripcast.plans.feature_tables import (
    load_validated_inputs,
    get_input_lineage,
    stored_features,
)
from tripcast.plans.scoring import load_saved_model, submission_from_saved_model
from tripcast.plans.users import calendar_features, load_labelled_users
from tripcast.plans.workspace import Workspace
from tripcast.sources.files import (
    checkpoint,
    record_or_verify_lineage,
    exists,
    resolve_output_dir,
)
from tripcast.sources.tables import read_table, create_local_table, get_table_path

# For each hyperparameter, the value giving the simpler model is listed first and wins ties.
DEFAULT_GRID = {"max_depth": (3, 6), "min_child_weight": (20, 1)}

COHORT_STARTS = (dt.date(2013, 1, 1), dt.date(2013, 7, 1), dt.date(2014, 1, 1))

_METRICS_SCHEMA = (
    "n_train bigint, n_holdout bigint, error double, ndcg double, baseline_ndcg double"
)


def holdout_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Rank countries for each held-out user with a model trained on earlier users."""
    fit_spec = _split_by_time(stored_features(spark, data_dir, output_dir), settings)
    [model] = fit_models([replace(fit_spec, held_out=None)])
    return _rank_and_evaluate(model, fit_spec.held_out, keep=["id"])


def promote_better_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    model_version: str = "candidate",
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train a candidate, and publish its submission only if it beats the serving model.

    The candidate is saved as ``models/<model_version>``; the serving model is at ``model_path``.
    Both are loaded from storage and evaluated on the same held-out users. The serving model wins
    NDCG ties. The scores and the winner's submission are written to ``promotions/<model_version>``.
    """
    output_root = resolve_output_dir(spark, output_dir, "promotion")
    k = preset.TOP_K
    promotion_dir = f"{output_root}/promotions/{model_version}"
    model_paths = {
        "serving": model_path or get_table_path(data_dir, "saved_model"),
        "candidate": Workspace(
            spark, output_root, model_version=model_version
        ).model_path,
    }
    table = stored_features(spark, data_dir, output_root)
    candidate_exists = exists(spark, model_paths["candidate"])
    if candidate_exists and not exists(spark, f"{promotion_dir}/candidate.json"):
        raise ValueError(
            f"model {model_version} may know the held-out users; choose a new version"
        )
    record_or_verify_lineage(
        spark, f"{promotion_dir}/candidate.json", [table.origin, asdict(settings)]
    )
    if not candidate_exists:
        fit_models([_split_by_time(table, settings)])[0].save(
            spark, model_paths["candidate"]
        )

    holdout_cohort = replace(preset.COHORT, start=preset.HOLDOUT_START)
    users = holdout_cohort.select(load_labelled_users(spark, data_dir))
    comparison = users.select("id", preset.LABEL)
    for role, path in model_paths.items():
        model = load_saved_model(spark, data_dir, path)
        users_with_measures = model.measure(
            users, read_table(spark, data_dir, "sessions")
        )
        gain = discounted_gain(true_rank(preset.LABEL)).cast("decimal(18, 15)")
        ranking = model.rank(users_with_measures, ["id", preset.LABEL], k).select(
            "id", "top_labels", gain
        )
        comparison = comparison.join(
            ranking.toDF("id", f"{role}_countries", role), "id"
        )
    comparison = checkpoint(comparison)
    # Decimal sums are independent of row order, so floating-point error cannot break a tie.
    mean_gains = comparison.agg(*map(F.avg, model_paths)).first()
    scores = {role: float(mean or 0) for role, mean in zip(model_paths, mean_gains)}
    winner = max(scores, key=scores.get)
    decision = {"ndcg": scores, "winner": winner, "model": model_paths[winner]}
    record_or_verify_lineage(spark, f"{promotion_dir}/decision.json", decision)
    if not exists(spark, f"{promotion_dir}/submission"):
        submission_from_saved_model(spark, data_dir, promotion_dir, model_paths[winner])
    return comparison.drop(*model_paths).withColumn("winner", F.lit(winner))


def cross_validated_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
    folds: int = 3,
) -> DataFrame:
    """Return out-of-fold country rankings for every labelled user.

    Folds are assigned by hashing the user id, so assignments are stable as users are added.
    """
    table = stored_features(spark, data_dir, output_dir)
    labelled_df = table.train.withColumn(
        "fold", F.pmod(F.xxhash64("id"), folds).cast("int")
    )
    fold = F.col("fold")
    train_dfs = [labelled_df.filter(fold != i) for i in range(folds)]
    training_sets = _run_concurrently(
        spark, partial(_prepare_training_set, table, settings), train_dfs
    )
    models = fit_models(
        [FitSpec(training_set, settings) for training_set in training_sets]
    )
    rankings = [
        _rank_and_evaluate(model, labelled_df.filter(fold == i), keep=["id", "fold"])
        for i, model in enumerate(models)
    ]
    return reduce(DataFrame.unionByName, rankings)


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
    grid: Mapping[str, Sequence[float]] | None = None,
    name: str = "best",
) -> DataFrame:
    """Compare holdout NDCG across a grid of hyperparameter values.

    The best combination is saved as ``settings/<name>.json``. Ties go to the first in grid order.
    """
    grid = grid or DEFAULT_GRID
    grid_points = list(product(*grid.values()))
    candidates = [replace(settings, **dict(zip(grid, point))) for point in grid_points]
    output_root = resolve_output_dir(spark, output_dir, "grid-search")
    record_or_verify_lineage(
        spark,
        f"{output_root}/grids/{name}.json",
        [asdict(candidate) for candidate in candidates],
    )
    table = stored_features(spark, data_dir, output_root)
    settings_by_bins = {candidate.max_bins: candidate for candidate in candidates}
    specs_by_bins = {
        bins: _split_by_time(table, candidate)
        for bins, candidate in settings_by_bins.items()
    }
    base_spec, *other_specs = [
        replace(specs_by_bins[candidate.max_bins], settings=candidate)
        for candidate in candidates
    ]
    holdout_metrics = held_out_quality([base_spec, *other_specs])
    best_index = max(
        range(len(grid_points)),
        key=lambda i: holdout_metrics[i].ndcg(preset.TOP_K) or 0.0,
    )
    record_or_verify_lineage(
        spark, f"{output_root}/settings/{name}.json", asdict(candidates[best_index])
    )

    baseline_ndcg = _compute_baseline_ndcg(base_spec)
    rows = [
        (
            *point,
            *_get_holdout_metrics(base_spec, metrics),
            baseline_ndcg,
            i == best_index,
        )
        for i, (point, metrics) in enumerate(zip(grid_points, holdout_metrics))
    ]
    param_schema = ", ".join(
        f"{param} {'int' if all(isinstance(v, int) for v in values) else 'double'}"
        for param, values in grid.items()
    )
    return create_local_table(
        spark, rows, f"{param_schema}, {_METRICS_SCHEMA}, is_best boolean"
    )


def choose_round_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(rounds=40),
    patience: int = 5,
) -> DataFrame:
    """Return per-round metrics, stopping early after ``patience`` rounds without a better NDCG."""
    fit_spec = _split_by_time(stored_features(spark, data_dir, output_dir), settings)
    k = preset.TOP_K
    curve = compute_learning_curve(fit_spec, k, patience)
    best_round = find_best_round(curve, k)
    baseline_ndcg = _compute_baseline_ndcg(fit_spec)
    rows = [
        (
            round_no,
            training.log_loss,
            held_out.error,
            held_out.ndcg(k),
            baseline_ndcg,
            round_no == best_round,
        )
        for round_no, (training, held_out) in enumerate(curve, start=1)
    ]
    schema = (
        "round_no int, train_log_loss double, error double, ndcg double, baseline_ndcg double, "
        "is_best boolean"
    )
    return create_local_table(spark, rows, schema)


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Compute holdout metrics with each feature group excluded in turn."""
    table = stored_features(spark, data_dir, output_dir)
    base_spec = _split_by_time(table, settings)
    session_columns = {measure.name for measure in preset.SESSION_MEASURES}
    calendar_columns = set(calendar_features(spark, data_dir).columns) & set(
        table.layout.numeric
    )
    feature_groups = {
        "none": (),
        "indicators": table.layout.vocabulary.columns,
        "sessions": session_columns,
        "calendar": calendar_columns,
        "profile": set(table.layout.numeric) - session_columns - calendar_columns,
    }
    fit_specs = [
        replace(base_spec, data=base_spec.data.without(columns))
        for columns in feature_groups.values()
    ]
    baseline_ndcg = _compute_baseline_ndcg(base_spec)
    rows = [
        (
            name,
            len(fit_spec.data.layout.names),
            *_get_holdout_metrics(fit_spec, metrics),
            baseline_ndcg,
        )
        for name, fit_spec, metrics in zip(
            feature_groups, fit_specs, held_out_quality(fit_specs)
        )
    ]
    return create_local_table(
        spark, rows, f"left_out string, n_features int, {_METRICS_SCHEMA}"
    )


def cohort_start_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
    starts: Sequence[dt.date] = COHORT_STARTS,
) -> DataFrame:
    """Rebuild the features and model for each cohort start date, and compare holdout metrics."""
    output_root = resolve_output_dir(spark, output_dir, "cohort-starts")
    users, sessions, holidays = load_validated_inputs(spark, data_dir)
    session_summary = checkpoint(
        summarize(sessions, "user_id", preset.SESSION_MEASURES)
    )
    lineage = get_input_lineage(spark, data_dir)

    def build_fit_spec(start: dt.date) -> FitSpec:
        config = replace(preset.FEATURES, cohort=replace(preset.COHORT, start=start))
        build_table = partial(
            assemble_features, users, session_summary, config, holidays
        )
        table = Workspace(spark, output_root, f"from_{start}").store_features(
            build_table, lineage
        )
        return _split_by_time(table, settings)

    fit_specs = _run_concurrently(spark, build_fit_spec, starts)
    rows = [
        (
            start,
            *_get_holdout_metrics(fit_spec, metrics),
            _compute_baseline_ndcg(fit_spec),
        )
        for start, fit_spec, metrics in zip(
            starts, fit_specs, held_out_quality(fit_specs)
        )
    ]
    return create_local_table(spark, rows, f"cohort_start date, {_METRICS_SCHEMA}")


def _run_concurrently(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """Apply ``work`` to each item in a thread pool so independent Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def _prepare_training_set(
    table: FeatureTable, settings: BoostSettings, rows: DataFrame
) -> TrainingSet:
    return TrainingSet.prepare(
        rows, table.layout, table.id_column, table.label, settings.max_bins
    )


def _split_by_time(table: FeatureTable, settings: BoostSettings) -> FitSpec:
    is_before_holdout = F.col("first_active_date") < F.lit(preset.HOLDOUT_START)
    training_set = _prepare_training_set(
        table, settings, table.train.filter(is_before_holdout)
    )
    return FitSpec(
        training_set, settings, held_out=table.train.filter(~is_before_holdout)
    )


def _get_holdout_metrics(fit_spec: FitSpec, held_out: RankingMetrics) -> tuple:
    return (
        fit_spec.data.row_count,
        held_out.rows,
        held_out.error,
        held_out.ndcg(preset.TOP_K),
    )


def _compute_baseline_ndcg(fit_spec: FitSpec) -> float | None:
    """Compute holdout NDCG for a baseline that ranks classes by training frequency."""
    holdout_counts = class_counts(fit_spec.held_out, fit_spec.data.label)
    counts_by_rank = [
        holdout_counts.pop(label, 0)
        for label in sort_classes_by_frequency(fit_spec.data.class_counts)
    ]
    return RankingMetrics(0.0, (sum(holdout_counts.values()), *counts_by_rank)).ndcg(
        preset.TOP_K
    )


def _rank_and_evaluate(model: Model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    scored = model.score(rows, keep=[*keep, preset.LABEL])
    true_probability = F.get(
        "probabilities", encode_label(F.col(preset.LABEL), model.classes)
    )
    return rank_classes(scored, model.classes, preset.TOP_K).select(
        *keep,
        preset.LABEL,
        F.col("top_labels").alias("top_countries"),
        F.zeroifnull(true_probability).alias("true_probability"),
        discounted_gain(true_rank(preset.LABEL)).alias("ndcg"),
    )
