"""Tests for scoring with, evaluating and explaining saved models, and for related jobs."""

import csv
import json
import math
import threading
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    collect_rankings_by_id,
    read_submission,
    collect_rows,
)
from tripcast.boosting.explanation import explain_top_class
from tripcast.boosting.forest import Forest, Split
from tripcast.boosting.settings import BoostSettings
from tripcast.plans import (
    deliveries,
    experiments,
    feature_tables,
    scoring,
    training,
    updates,
)
from tripcast.plans.workspace import Workspace
from tripcast.sources.schemas import SESSIONS, TEST_USERS
from tripcast.sources.tables import read_table, create_local_table
from tripcast.streaming import actions

FAST_SETTINGS = BoostSettings(rounds=2, max_depth=3, min_child_weight=1, max_bins=8)


def test_scoring_jobs_accept_trained_model(spark, small_dir, tmp_path):
    expected_df = training.train_and_write_submission(
        spark, small_dir, str(tmp_path), settings=FAST_SETTINGS
    )
    model_path = Workspace(spark, str(tmp_path)).model_path
    actual_df = scoring.submission_from_saved_model(
        spark, small_dir, model_path=model_path
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert (
        max(
            row.ndcg
            for row in scoring.ndcg_at_k(spark, small_dir, model_path).collect()
        )
        > 0.7
    )
    live_df = actions.stream_live_rankings(spark, small_dir, model_path=model_path)
    live_rankings = dict(collect_rows(live_df.select("id", "top_countries")))
    assert (
        live_rankings
        and live_rankings.items() <= collect_rankings_by_id(expected_df).items()
    )


def test_promotes_model_with_higher_ndcg(spark, small_dir, tmp_path):
    output_dir = str(tmp_path)
    rows = experiments.promote_better_model(
        spark, small_dir, output_dir, settings=FAST_SETTINGS
    ).collect()
    holdout_df = experiments.holdout_ranking(
        spark, small_dir, output_dir, FAST_SETTINGS
    ).select("id", "top_countries")
    assert_same_rows(
        [(row.id, row.candidate_countries) for row in rows], collect_rows(holdout_df)
    )

    def compute_ndcg(role):
        rankings = [(row.country_destination, row[f"{role}_countries"]) for row in rows]
        gains = [
            1 / math.log2(top_k.index(label) + 2)
            for label, top_k in rankings
            if label in top_k
        ]
        return sum(gains) / len(rows)

    decision = json.loads((tmp_path / "promotions/candidate/decision.json").read_text())
    assert decision["ndcg"] == pytest.approx(
        {role: compute_ndcg(role) for role in decision["ndcg"]}
    )
    assert {row.winner for row in rows} == {
        max(["serving", "candidate"], key=compute_ndcg)
    }
    expected_df = scoring.submission_from_saved_model(
        spark, small_dir, model_path=decision["model"]
    )
    submission = read_submission(tmp_path / "promotions/candidate/submission/csv")
    assert submission == collect_rankings_by_id(expected_df)


def test_submission_supports_custom_key_and_label_columns(spark, tmp_path):
    label_expr = "if(id < 90, if(id % 2 = 0, 'a', 'b'), NULL)"
    df = spark.range(100).selectExpr(
        "id AS order_no", "id % 2 = 1 AS odd", f"{label_expr} AS tier"
    )
    workspace = Workspace(spark, str(tmp_path))
    ranking_df = training.train_and_submit(
        df, "order_no", "tier", 1, workspace, FAST_SETTINGS
    )
    expected = [(order_no, 1, "ab"[order_no % 2]) for order_no in range(90, 100)]
    assert_same_rows(
        collect_rows(ranking_df.select("order_no", "rank", "tier")), expected
    )
    [features_path] = tmp_path.glob("models/*/features.json")
    assert json.loads(features_path.read_text())["ordered"] == ["odd"]
    headers = {
        tuple(next(csv.reader(path.open())))
        for path in tmp_path.glob("subm*/res*/*.csv")
    }
    assert headers == {("order_no", "tier")}


def test_predicts_signup_app_for_unlabelled_session_users(spark, small_dir):
    ranking_df = training.submission_for_other_target(
        spark, small_dir, settings=FAST_SETTINGS
    )
    session_user_ids = set(
        pq.read_table(f"{small_dir}/sessions.parquet")["user_id"].to_pylist()
    ) - {None}
    profiles = pq.read_table(f"{small_dir}/train_users.parquet").to_pylist()
    unlabelled_ids = session_user_ids - {
        user["id"] for user in profiles if user["signup_app"] is not None
    }
    assert ranking_df.columns == ["user_id", "rank", "signup_app", "probability"]
    expected = [(user_id, rank) for user_id in unlabelled_ids for rank in (1, 2, 3)]
    assert_same_rows(collect_rows(ranking_df.select("user_id", "rank")), expected)


def test_feature_contributions_match_hand_computed_values(spark):
    tree = {
        1: Split("x", 0.5, 2, 3, 3),
        2: -4.0,
        3: Split("y", 0.5, 4, 5, 4),
        4: 2.0,
        5: 6.0,
    }
    nodes = [(1, "a", node_id, node) for node_id, node in tree.items()] + [
        (1, "b", 6, 0.0)
    ]
    covers = {1: 4.0, 2: 1.0, 3: 3.0, 4: 0.0, 5: 0.0, 6: 1.0}
    rows = [(1, [None, 1.0]), (2, [1.0, None]), (3, [0.0, 0.0])]
    inputs_df = create_local_table(spark, rows, "id int, inputs array<double>")
    assert sorted(
        collect_rows(explain_top_class(Forest.from_nodes(nodes), covers, inputs_df))
    ) == [
        (1, "x", "a", 2.0, 2.0, 6.0),
        (1, "y", "a", 2.0, 2.0, 6.0),
        (2, "x", "a", 2.0, 2.0, 2.0),
        (2, "y", "a", -2.0, 2.0, 2.0),
    ]


def test_feature_contributions_and_base_sum_to_top_country_margin(spark, small_dir):
    totals = defaultdict(float)
    for row in scoring.explain_top_country(spark, small_dir).collect():
        totals[row.id, row.country, row.margin - row.base] += row.contribution
    assert all(
        total == pytest.approx(delta, abs=1e-6) for (*_, delta), total in totals.items()
    )
    top_country_df = scoring.submission_from_saved_model(spark, small_dir).where(
        "rank = 1"
    )
    assert_same_rows(
        [key[:2] for key in totals],
        collect_rows(top_country_df.select("id", "country")),
    )


def test_binning_loses_gain_only_when_distinct_values_exceed_max_bins(
    spark, small_dir, tmp_path
):
    report = feature_tables.split_resolution_loss(
        spark, small_dir, str(tmp_path)
    ).collect()
    train_pdf = feature_tables.stored_features(
        spark, small_dir, str(tmp_path)
    ).train.toPandas()
    exact_gains = (
        feature_tables.best_first_splits(spark, small_dir)
        .groupBy("feature")
        .max("gain")
    )
    exact_gains = dict(collect_rows(exact_gains))
    assert len(report) == 3 * 87 and any(
        row.binned_gain < row.exact_gain for row in report
    )
    for row in report:
        distinct_values = sorted(train_pdf[row.feature].dropna().unique())
        assert (
            row.n_values == len(distinct_values) and len(row.thresholds) < row.max_bins
        )
        assert (
            row.binned_gain
            <= row.exact_gain
            == pytest.approx(exact_gains.get(row.feature, 0))
        )
        if row.n_values <= row.max_bins:
            assert (
                row.thresholds == distinct_values[1:]
                and row.binned_gain == row.exact_gain
            )


def test_first_update_builds_concurrently_with_base_version_and_publishes_after_it(
    spark, small_dir, tmp_path, monkeypatch
):
    update_built = threading.Event()

    def fail_after_update_is_built(*args):
        assert update_built.wait(300)
        raise Stopped

    monkeypatch.setattr(updates, "stored_features", fail_after_update_is_built)
    monkeypatch.setattr(updates, "build_features", lambda *args: update_built.set())
    with pytest.raises(Stopped):
        updates.update_feature_tables(spark, small_dir, str(tmp_path))
    assert not (tmp_path / "features").exists()


def test_update_matches_full_rebuild_from_merged_inputs(spark, small_dir, tmp_path):
    merged_dir = f"{tmp_path}/merged"
    output_dir = f"{tmp_path}/out"
    users_df = deliveries.upsert_csv_users(spark, small_dir).drop("line_id", "change")
    users_df = users_df.selectExpr("*", "'' AS date_first_booking")
    session_dfs = [
        read_table(spark, small_dir, name) for name in ("sessions", "late_sessions")
    ]
    session_dfs.append(deliveries.load_session_csv(spark, small_dir).where("accepted"))
    users_df.write.parquet(f"{merged_dir}/train_users.parquet")
    users_df.select(TEST_USERS.names).limit(0).write.parquet(
        f"{merged_dir}/test_users.parquet"
    )
    for df in session_dfs:
        df.select(SESSIONS.names).write.parquet(
            f"{merged_dir}/sessions.parquet", mode="append"
        )
    holidays_df = read_table(spark, small_dir, "holiday_calendar")
    holidays_df.write.parquet(f"{merged_dir}/holiday_calendar.parquet")

    def build_snapshot(data_dir, target_dir=None):
        features_df = feature_tables.build_feature_tables(spark, data_dir, target_dir)
        columns = sorted(features_df.columns[3:-1])
        return {
            r[0]: (*r[1:3], [r[name] for name in columns], r[-1])
            for r in features_df.collect()
        }

    old = build_snapshot(small_dir, output_dir)
    new = build_snapshot(merged_dir)
    expected = {}
    for user_id in old.keys() | new.keys():
        matched_status = (
            "unchanged" if old.get(user_id) == new.get(user_id) else "changed"
        )
        change_type = (
            "added"
            if user_id not in old
            else "removed" if user_id not in new else matched_status
        )
        expected[user_id] = (change_type, *new.get(user_id, (None,) * 4))
    actual = collect_rows(updates.update_feature_tables(spark, small_dir, output_dir))
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )
    mtimes_before_rerun = get_file_mtimes(output_dir)
    updates.update_feature_tables(spark, small_dir, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before_rerun
