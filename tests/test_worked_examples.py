"""Report tests on nine synthetic accounts, with all expected values calculated by hand."""

import math

import pytest

from tests.support import assert_same_rows, collect_rows, write_table
from tripcast.plans import baselines, behaviour, categories, reports, scoring, signals

USER_FIELDS = (
    "id timestamp_first_active country_destination gender age signup_method signup_flow "
    "signup_app first_device_type first_browser"
)
TRAIN_USERS = [
    (
        "a",
        20140105100000,
        "NDF",
        "MALE",
        20.0,
        "basic",
        0,
        "Web",
        "iPad",
        "Mobile Safari",
    ),
    (
        "b",
        20140120100000,
        "NDF",
        "FEMALE",
        50.0,
        "basic",
        0,
        "Web",
        "Mac Desktop",
        "Chrome",
    ),
    ("c", 20140131235959, "AA", "FEMALE", 60.0, "basic", 12, "iOS", "iPhone", "Safari"),
    ("d", 20140201000000, "AA", "MALE", None, "google", 12, "iOS", "iPad", "Safari"),
    (
        "e",
        20140210100000,
        "ZZ",
        "MALE",
        40.0,
        "google",
        None,
        None,
        "iPhone",
        "Chromium",
    ),
    ("too old", 20120301100000, "NDF", "FEMALE"),
    ("undated", 20140230100000, "AA", "FEMALE"),
]
TEST_USERS = [("t", 20140702100000), ("u", 20140703100000, None, "MALE")]

ACTION_FIELDS = "user_id action action_detail"
ACTIONS = [
    ("a", "search", "list"),
    ("a", "search", "list"),
    ("a", None, ""),
    ("c", "search", "list"),
    ("c", "book", None),
    ("d", "book", "p5"),
    ("t", "", None),
    ("too old", "search", "list"),
    ("B", "book", "p5"),
    (None, "book", "p5"),
]

# The model ranks NDF first if age is below 40 or missing, and AA otherwise. It has no ZZ class.
# The true label therefore ranks first for a and c, second for b and d, and is unranked for e.
NODE_FIELDS = (
    "node_id round_no country depth is_leaf feature threshold yes_id no_id missing_id "
    "leaf_value gain cover"
)
NODES = [
    (1, 1, "NDF", 0, False, "age", 40.0, 2, 3, 2, 0.0, 1.0, 2.0),
    (2, 1, "NDF", 1, True, "", 0.0, 2, 2, 2, 1.0, 0.0, 1.0),
    (3, 1, "NDF", 1, True, "", 0.0, 3, 3, 3, -1.0, 0.0, 1.0),
    (4, 1, "AA", 0, True, "", 0.0, 4, 4, 4, 0.0, 0.0, 2.0),
]
RANK_2_NDCG = 1 / math.log2(3)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("worked")
    tables = {
        "train_users": (USER_FIELDS, TRAIN_USERS),
        "test_users": (USER_FIELDS, TEST_USERS),
        "sessions": (ACTION_FIELDS, ACTIONS),
        "saved_model": (NODE_FIELDS, NODES),
    }
    for name, (fields, rows) in tables.items():
        write_table(tables_dir, name, [dict(zip(fields.split(), row)) for row in rows])
    return str(tables_dir)


def test_level_lift_is_relative_to_all_labelled_users(spark, data_dir):
    mix_df = categories.destination_mix_by_level(spark, data_dir).filter(
        "column_name = 'gender'"
    )
    expected = [
        ("gender", "MALE", "NDF", 1, 1 / 3, 5 / 6),
        ("gender", "MALE", "AA", 1, 1 / 3, 5 / 6),
        ("gender", "MALE", "ZZ", 1, 1 / 3, 5 / 3),
        ("gender", "FEMALE", "NDF", 1, 0.5, 1.25),
        ("gender", "FEMALE", "AA", 1, 0.5, 1.25),
    ]
    assert_same_rows(collect_rows(mix_df), expected)


def test_shift_ratio_is_null_for_level_unseen_in_training(spark, data_dir):
    shift_df = categories.level_shift_train_test(spark, data_dir).filter(
        "column_name = 'gender'"
    )
    expected = [
        ("gender", "MALE", 3, 1, 0.6, 0.5, 5 / 6),
        ("gender", "FEMALE", 2, 0, 0.4, 0.0, 0.0),
        ("gender", "NA", 0, 1, 0.0, 0.5, None),
    ]
    assert_same_rows(collect_rows(shift_df), expected)


def test_monthly_report_includes_old_and_undated_users(spark, data_dir):
    expected = [
        ("2012-03", 1, 1, 1, 1, 1.0, 1.0),
        ("2014-01", 3, 3, 2, 5, 2.5, 2 / 3),
        ("2014-02", 2, 2, 1, 1, 1.0, 0.0),
        ("2014-07", 2, 0, 1, 1, 1.0, None),
        (None, 1, 1, 0, 0, None, 0.0),
    ]
    assert_same_rows(
        collect_rows(reports.monthly_cohort_report(spark, data_dir)), expected
    )


def test_equally_frequent_combinations_have_same_rank(spark, data_dir):
    expected = [
        ("method_flow", "basic", "0", 2, 2 / 3, 1, 1),
        ("method_flow", "basic", "12", 1, 1 / 3, 2, 0),
        ("method_flow", "google", "12", 1, 0.5, 1, 1),
        ("method_flow", "google", None, 1, 0.5, 1, None),
        ("method_flow", None, None, 4, 1.0, 1, 0),
        ("app_device", "Web", "iPad", 1, 0.5, 1, 1),
        ("app_device", "Web", "Mac Desktop", 1, 0.5, 1, 1),
        ("app_device", "iOS", "iPhone", 1, 0.5, 1, 1),
        ("app_device", "iOS", "iPad", 1, 0.5, 1, 0),
        ("app_device", None, "iPhone", 1, 0.2, 2, None),
        ("app_device", None, None, 4, 0.8, 1, 0),
        ("device_browser", "iPad", "Safari", 2, 1.0, 1, 1),
        ("device_browser", "Mac Desktop", "Chrome", 1, 1.0, 1, 0),
        ("device_browser", "iPhone", "Safari", 1, 0.5, 1, 1),
        ("device_browser", "iPhone", "Chrome", 1, 0.5, 1, 0),
        ("device_browser", None, None, 4, 1.0, 1, None),
    ]
    assert_same_rows(
        collect_rows(reports.usual_combinations(spark, data_dir)), expected
    )


def test_backtest_trains_only_on_prior_months(spark, data_dir):
    expected = [("2014-02", ["NDF", "AA"], 3, 2, 1.0, RANK_2_NDCG / 2)]
    assert_same_rows(
        collect_rows(baselines.baseline_backtest(spark, data_dir)), expected
    )


def test_no_booking_rates_count_distinct_users(spark, data_dir):
    expected = [
        ("action", "search", 2, 1, 0.5, 1.5),
        ("action", "book", 2, 0, 0.0, 0.0),
        ("action_detail", "list", 2, 1, 0.5, 1.5),
        ("action_detail", "", 1, 1, 1.0, 3.0),
        ("action_detail", "p5", 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        collect_rows(signals.action_no_booking_rates(spark, data_dir)), expected
    )


def test_action_profiles_count_duplicates_and_distinguish_null_from_empty(
    spark, data_dir
):
    expected = [
        ("a", "search", 2, 2 / 3),
        ("a", "NA", 1, 1 / 3),
        ("c", "search", 1, 0.5),
        ("c", "book", 1, 0.5),
        ("d", "book", 1, 1.0),
        ("t", "", 1, 1.0),
    ]
    assert_same_rows(
        collect_rows(behaviour.full_action_profile(spark, data_dir)), expected
    )


def test_confusion_matrix_includes_label_missing_from_model(spark, data_dir):
    expected = [
        ("NDF", "NDF", 1, 0.5, 0.5),
        ("NDF", "AA", 1, 0.5, 1 / 3),
        ("AA", "NDF", 1, 0.5, 0.5),
        ("AA", "AA", 1, 0.5, 1 / 3),
        ("ZZ", "AA", 1, 1.0, 1 / 3),
    ]
    assert_same_rows(collect_rows(scoring.confusion_matrix(spark, data_dir)), expected)


def test_segments_cover_all_labelled_users_in_each_dimension(spark, data_dir):
    expected = [
        ("month", "2014-01", 3, 1 / 3, (2 + RANK_2_NDCG) / 3),
        ("month", "2014-02", 2, 1.0, RANK_2_NDCG / 2),
        ("signup_app", "Web", 2, 0.5, (1 + RANK_2_NDCG) / 2),
        ("signup_app", "iOS", 2, 0.5, (1 + RANK_2_NDCG) / 2),
        ("signup_app", None, 1, 1.0, 0.0),
        ("first_device_type", "iPad", 2, 0.5, (1 + RANK_2_NDCG) / 2),
        ("first_device_type", "Mac Desktop", 1, 1.0, RANK_2_NDCG),
        ("first_device_type", "iPhone", 2, 0.5, 0.5),
        ("has_sessions", "yes", 3, 1 / 3, (2 + RANK_2_NDCG) / 3),
        ("has_sessions", "no", 2, 1.0, RANK_2_NDCG / 2),
    ]
    assert_same_rows(
        collect_rows(scoring.ranking_quality_by_segment(spark, data_dir)), expected
    )
