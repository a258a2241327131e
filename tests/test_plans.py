"""Tests for the physical plan properties that the jobs need in order to scale."""

import pytest

from tripcast.plans import behaviour, feature_tables, scoring, users


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        users.repair_ages,
        users.signup_features,
        users.calendar_features,
        users.select_cohort,
    ],
)
def test_cleaning_jobs_do_not_shuffle_users(
    spark, small_dir, plan_of, as_if_large, job
):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("hashpartitioning") == plan.count("hashpartitioning(_holiday")
    assert "referral_campaign" not in plan


def test_cohort_start_filter_is_pushed_down(spark, small_dir, capsys):
    users.select_cohort(spark, small_dir).explain("formatted")
    assert (
        "GreaterThanOrEqual(timestamp_first_active,20130701000000)"
        in capsys.readouterr().out
    )


def test_action_shares_use_one_scan_and_one_shuffle_of_partial_counts(
    spark, small_dir, plan_of
):
    plan = plan_of(behaviour.action_shares(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan and "struct<user_id:string,action:string>" in plan


def test_features_avoid_python_udfs_and_expensive_operators(
    spark, small_dir, plan_of, as_if_large
):
    plan = plan_of(feature_tables.user_features(spark, small_dir).rows)
    for forbidden in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "ObjectHash",
    ):
        assert forbidden not in plan


def test_scoring_traverses_trees_once_with_no_downstream_shuffle(
    spark, small_dir, plan_of
):
    downstream_plan, _ = plan_of(
        scoring.saved_model_probabilities(spark, small_dir)
    ).split("MapInArrow")
    assert "Exchange" not in downstream_plan
