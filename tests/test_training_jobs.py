"""End-to-end training tests. Short runs check pipeline behaviour; a full run checks quality."""

import datetime as dt
import json
import math
import shutil
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    collect_rankings_by_id,
    run_query,
    read_submission,
    collect_rows,
    stop_before_publishing,
    write_csv_files,
)
from tripcast import preset
from tripcast.boosting.model import Model
from tripcast.boosting.settings import BoostSettings
from tripcast.boosting.training import load_saved_rounds
from tripcast.operators.features import FeatureTable
from tripcast.plans import deliveries, experiments, feature_tables, training
from tripcast.plans.users_sql import DATED_USERS, LABELLED_USERS, UNLABELLED_USERS
from tripcast.plans.workspace import Workspace
from tripcast.sources.schemas import TEST_USERS

FAST_SETTINGS = BoostSettings(rounds=2, max_depth=2, min_child_weight=1)


@pytest.fixture(scope="module")
def built(spark, medium_dir, tmp_path_factory):
    features_dir = tmp_path_factory.mktemp("features")
    feature_tables.build_feature_tables(spark, medium_dir, str(features_dir))
    return features_dir


@pytest.fixture
def output(built, tmp_path):
    """Return an output directory prepopulated with the feature tables."""
    return str(shutil.copytree(built, tmp_path / "out"))


def compute_frequency_baseline(data_dir, start_date="2013-07-01"):
    """Return the training and holdout user counts and the class-frequency baseline NDCG."""
    sql = f"""
    SELECT list(country_destination) FROM ({DATED_USERS})
    WHERE country_destination NOTNULL AND active_on >= DATE '{start_date}'
    GROUP BY active_on >= DATE '2014-04-01' ORDER BY min(active_on)
    """
    (train,), (holdout,) = run_query(data_dir, sql)
    top_k = [label for label, _ in Counter(sorted(train)).most_common(5)]
    return (
        len(train),
        len(holdout),
        sum(gain(label, top_k) for label in holdout) / len(holdout),
    )


def gain(label, top_k):
    return 1 / math.log2(top_k.index(label) + 2) if label in top_k else 0.0


def test_model_is_trained_once_and_reused(spark, medium_dir, output):
    nodes = collect_rows(
        training.train_destination_model(
            spark, medium_dir, output, settings=FAST_SETTINGS
        )
    )
    nodes_by_key = {row[:3]: row for row in nodes}
    gains = Counter()
    for round_no, country, node_no, feature, *split, leaf_value, cover in nodes:
        assert {field is None for field in (feature, *split)} == {
            leaf_value is not None
        }
        if feature:
            children = [
                nodes_by_key[round_no, country, 2 * node_no + side] for side in (0, 1)
            ]
            assert sum(child[-1] for child in children) == cover
            gains[feature] += split[-1]

    model_mtimes = get_file_mtimes(f"{output}/models")
    importance = training.trained_feature_importance(
        spark, medium_dir, output, FAST_SETTINGS
    )
    ranked = enumerate(gains.most_common(), start=1)
    expected = [(name, total / gains.total(), rank) for rank, (name, total) in ranked]
    assert_same_rows(
        collect_rows(importance.select("feature", "gain", "rank")), expected
    )

    ranking = training.train_and_write_submission(
        spark, medium_dir, output, settings=FAST_SETTINGS, k=3
    )
    submission = read_submission(f"{output}/submissions/res_10_02_01")
    assert submission == collect_rankings_by_id(ranking) and {
        len(set(top_k)) for top_k in submission.values()
    } == {3}
    assert submission.keys() == {
        row[0] for row in run_query(medium_dir, UNLABELLED_USERS)
    }
    assert get_file_mtimes(f"{output}/models") == model_mtimes
    with pytest.raises(ValueError, match="other settings"):
        training.train_destination_model(spark, medium_dir, output)


def test_resumed_run_log_matches_uninterrupted_run(spark, medium_dir, output, tmp_path):
    settings = replace(FAST_SETTINGS, rounds=3)
    other_output = str(shutil.copytree(output, tmp_path / "other"))
    resumed = training.resume_training(
        spark, medium_dir, output, settings, stop_after=1
    )
    uninterrupted = training.resume_training(
        spark, medium_dir, other_output, settings, stop_after=3
    )
    assert collect_rows(resumed.select("round_no", "run_no")) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert_same_rows(
        collect_rows(resumed.drop("run_no")), collect_rows(uninterrupted.drop("run_no"))
    )


def test_feature_groups_improve_ndcg_with_default_settings(spark, medium_dir, output):
    ablation_df = experiments.feature_group_ablation(spark, medium_dir, output)
    results = {row.left_out: row for row in ablation_df.collect()}
    n_train, n_holdout, baseline = compute_frequency_baseline(medium_dir)
    for row in results.values():
        assert (row.n_train, row.n_holdout) == (n_train, n_holdout)
        assert (
            row.baseline_ndcg == pytest.approx(baseline) and baseline < row.ndcg < 0.9
        )
    full = results["none"]
    assert full.ndcg > max(
        baseline + 0.025, results["sessions"].ndcg, results["indicators"].ndcg
    )
    sizes = [
        full.n_features - results[g].n_features
        for g in ("sessions", "calendar", "profile")
    ]
    assert sizes == [58, 13, 16] and results["indicators"].n_features == 87


def test_grid_search_saves_best_settings_and_matches_holdout_ndcg(
    spark, medium_dir, output
):
    grid = {"max_depth": (1, 2), "learning_rate": (0.3, 1)}
    results = experiments.grid_search(
        spark, medium_dir, output, FAST_SETTINGS, grid
    ).collect()
    [best] = [row for row in results if row.is_best]
    assert len(results) == 4 and best.ndcg == max(row.ndcg for row in results)
    with open(f"{output}/settings/best.json") as settings_file:
        settings = BoostSettings(**json.load(settings_file))
    assert settings == replace(
        FAST_SETTINGS, max_depth=best.max_depth, learning_rate=best.learning_rate
    )

    users = experiments.holdout_ranking(spark, medium_dir, output, settings).collect()
    gains = [gain(user.country_destination, user.top_countries) for user in users]
    assert [user.ndcg for user in users] == pytest.approx(gains)
    assert (len(users), sum(gains) / len(users)) == pytest.approx(
        (best.n_holdout, best.ndcg)
    )


def test_grid_search_breaks_ties_by_grid_order(spark, medium_dir, output):
    grid = {"min_child_weight": (10**6, 10**5)}
    results_df = experiments.grid_search(spark, medium_dir, output, FAST_SETTINGS, grid)
    assert collect_rows(results_df.select("min_child_weight", "is_best")) == [
        (10**6, True),
        (10**5, False),
    ]
    rerun_df = experiments.grid_search(spark, medium_dir, output, FAST_SETTINGS, grid)
    assert collect_rows(rerun_df) == collect_rows(results_df)
    with pytest.raises(ValueError, match="new version or name"):
        experiments.grid_search(spark, medium_dir, output, FAST_SETTINGS)


def test_boosting_stops_early_when_ndcg_stops_improving(spark, medium_dir, output):
    high_lr_settings = replace(FAST_SETTINGS, rounds=30, learning_rate=1.0)
    curve = experiments.choose_round_count(
        spark, medium_dir, output, high_lr_settings, patience=2
    ).collect()
    [best] = [row for row in curve if row.is_best]
    assert best == max(curve, key=lambda row: row.ndcg)
    assert [row.round_no for row in curve] == list(range(1, best.round_no + 3))


def test_cross_validation_ranks_every_labelled_user_once(spark, medium_dir, output):
    users = experiments.cross_validated_ranking(
        spark, medium_dir, output, FAST_SETTINGS
    ).collect()
    expected = run_query(
        medium_dir, f"SELECT id, country_destination FROM ({LABELLED_USERS})"
    )
    assert_same_rows([(user.id, user.country_destination) for user in users], expected)
    fold_sizes = Counter(user.fold for user in users)
    assert fold_sizes.keys() == {0, 1, 2} and all(
        0.28 < n / len(users) < 0.39 for n in fold_sizes.values()
    )
    assert all(0 < user.true_probability < 1 for user in users)


def test_cross_validation_does_not_leak_fold_labels(
    spark, medium_dir, output, monkeypatch
):
    def collect_fold_rankings():
        ranking = experiments.cross_validated_ranking(
            spark, medium_dir, output, FAST_SETTINGS, folds=2
        )
        rows = collect_rows(ranking.select("fold", "id", "top_countries"))
        return [sorted(row for row in rows if row[0] == fold) for fold in (0, 1)]

    before = collect_fold_rankings()
    features = feature_tables.stored_features(spark, medium_dir, output)
    relabelled = F.expr("if(pmod(xxhash64(id), 2) = 0, 'other', country_destination)")
    modified_features = replace(
        features, rows=features.rows.withColumn("country_destination", relabelled)
    )
    monkeypatch.setattr(experiments, "stored_features", lambda *_: modified_features)
    after = collect_fold_rankings()
    assert after[0] == before[0] and after[1] != before[1]


def test_default_model_outperforms_class_frequency_baseline(spark, medium_dir, output):
    ranking = training.train_and_write_submission(spark, medium_dir, output)
    assert ranking.filter("rank = 1").select("country").distinct().count() >= 3
    labels = Counter(
        run_query(medium_dir, f"SELECT country_destination FROM ({LABELLED_USERS})")
    )
    entropy = (
        -sum(n * math.log(n / labels.total()) for n in labels.values()) / labels.total()
    )
    last_round = load_saved_rounds(spark, Workspace(spark, output).progress_path)[-1]
    assert last_round.round_no == 21 and last_round.quality.log_loss <= 0.8 * entropy

    importance = training.trained_feature_importance(spark, medium_dir, output)
    top_features = {
        name
        for (name,) in collect_rows(importance.filter("rank <= 15").select("feature"))
    }
    assert top_features & {"age", "age_adj"}
    assert top_features & {measure.name for measure in preset.SESSION_MEASURES}
    assert any(name.startswith("site_language") for name in top_features)


def test_cohort_starts_use_same_holdout_set(spark, small_dir):
    start_dates = [dt.date(2012, 1, 1), dt.date(2014, 1, 1)]
    comparison_df = experiments.cohort_start_comparison(
        spark, small_dir, None, FAST_SETTINGS, start_dates
    )
    actual = collect_rows(
        comparison_df.select("cohort_start", "n_train", "n_holdout", "baseline_ndcg")
    )
    assert_same_rows(
        actual,
        [
            (start, *compute_frequency_baseline(small_dir, start))
            for start in start_dates
        ],
    )


def test_csv_pipeline_resumes_after_interruption_at_any_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    landing_dir = write_csv_files(small_dir, tmp_path / "landing")
    output_dir = f"{tmp_path}/out"
    published_mtimes = {}
    for stage in ("/sessions/rows/", "/round-00002", "/models/", "/submissions/"):
        with pytest.raises(Stopped), stop_before_publishing(monkeypatch, stage):
            deliveries.run_delivery(
                spark, small_dir, output_dir, landing_dir, settings=FAST_SETTINGS
            )
        published_mtimes = get_file_mtimes(output_dir) | published_mtimes
    ranking = deliveries.run_delivery(
        spark, small_dir, output_dir, landing_dir, settings=FAST_SETTINGS
    )
    assert published_mtimes.items() <= get_file_mtimes(output_dir).items()

    expected_df = deliveries.csv_to_submission(spark, small_dir, settings=FAST_SETTINGS)
    assert_same_rows(
        collect_rows(ranking.drop("line_id")), collect_rows(expected_df.drop("line_id"))
    )
    probs_by_line = defaultdict(list)
    for line_id, _, _, _, probability in sorted(collect_rows(expected_df)):
        probs_by_line[line_id].append(probability)
    assert all(
        p == sorted(p, reverse=True) and 0 < sum(p) <= 1 for p in probs_by_line.values()
    )


def test_new_delivery_is_encoded_with_model_feature_layout(
    spark, medium_dir, small_dir, output
):
    training.train_destination_model(spark, medium_dir, output, settings=FAST_SETTINGS)
    ranking = deliveries.rank_delivery_with_trained_model(spark, small_dir, output)
    [version_dir] = Path(output).glob("features/delivery_*")
    workspace = Workspace(spark, output, version_dir.name)
    features = FeatureTable.load(spark, workspace.features_path)
    assert features.layout == Model.load(spark, workspace.model_path).layout
    assert ranking.count() == 5 * features.test.count() > 0

    # A second delivery with one synthetic account is ranked under a separate version name.
    landing_dir = Path(output).parent / "landing"
    landing_dir.mkdir()
    user_row = (
        "u1,2014-8-2,20140802030405,,MALE,30,basic,0,en,none,none,Web,iPad,Safari"
    )
    (landing_dir / "test_users.csv").write_text(
        f"{','.join(TEST_USERS.names)}\n{user_row}\n"
    )
    second_ranking = deliveries.rank_delivery_with_trained_model(
        spark, small_dir, output, str(landing_dir)
    )
    assert collect_rows(second_ranking.select("id")) == [("u1",)] * 5

    deliveries.build_feature_tables_from_csv(
        spark, small_dir, output, feature_version="own"
    )
    with pytest.raises(ValueError, match="other input"):
        deliveries.run_delivery(
            spark, small_dir, output, str(landing_dir), feature_version="own"
        )
    with pytest.raises(ValueError, match="other input"):
        feature_tables.build_feature_tables(spark, small_dir, output)
    with pytest.raises(ValueError, match="not laid out"):
        Workspace(spark, output, "own").submit(name="own")
