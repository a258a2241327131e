"""Tests that every batch job expressible in SQL matches its reference query."""

import pytest

from tests.support import assert_matches_sql, session_settings
from tripcast.plans import (
    baselines,
    baselines_sql,
    behaviour,
    behaviour_sql,
    categories,
    categories_sql,
    commerce,
    commerce_sql,
    deliveries,
    deliveries_sql,
    feature_tables,
    feature_tables_sql,
    late_actions,
    late_actions_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    signals,
    signals_sql,
    users,
    users_sql,
)

SQL_BY_JOB = {
    users.stack_users: users_sql.STACKED_USERS,
    users.select_cohort: users_sql.COHORT_DATES,
    users.repair_ages: users_sql.REPAIRED_AGES,
    users.signup_features: users_sql.SIGNUP_FEATURES,
    users.device_browser_features: users_sql.DEVICE_BROWSER_FEATURES,
    users.calendar_features: users_sql.CALENDAR_FEATURES,
    users.extended_date_parts: users_sql.EXTENDED_DATE_PARTS,
    categories.level_counts: categories_sql.LEVEL_COUNTS,
    categories.one_hot_encode: categories_sql.USER_INDICATORS,
    categories.encode_with_train_vocabulary: categories_sql.INDICATORS_BY_TRAIN_VOCABULARY,
    categories.destination_mix_by_level: categories_sql.DESTINATION_MIX,
    categories.level_shift_train_test: categories_sql.LEVEL_SHIFT,
    behaviour.cohort_sessions: behaviour_sql.COHORT_SESSIONS,
    behaviour.action_type_shares: behaviour_sql.ACTION_TYPE_SHARES,
    behaviour.action_shares: behaviour_sql.ACTION_SHARES,
    behaviour.action_detail_shares: behaviour_sql.ACTION_DETAIL_SHARES,
    behaviour.booking_signal_shares: behaviour_sql.BOOKING_SIGNAL_SHARES,
    behaviour.device_usage: behaviour_sql.DEVICE_USAGE,
    behaviour.duration_stats: behaviour_sql.DURATION_STATS,
    behaviour.session_features: behaviour_sql.SESSION_FEATURES,
    behaviour.full_action_profile: behaviour_sql.ACTION_PROFILE,
    behaviour.duration_by_action: behaviour_sql.DURATION_BY_ACTION,
    signals.action_no_booking_rates: signals_sql.NO_BOOKING_RATES,
    signals.refresh_signal_groups: signals_sql.REFRESHED_SIGNAL_SHARES,
    reports.validate_inputs: reports_sql.INPUT_CHECKS,
    reports.monthly_cohort_report: reports_sql.MONTHLY_COHORTS,
    reports.usual_combinations: reports_sql.USUAL_COMBINATIONS,
    feature_tables.build_feature_tables: feature_tables_sql.FEATURE_TABLES,
    feature_tables.label_dictionary: feature_tables_sql.LABEL_DICTIONARY,
    feature_tables.design_matrix: feature_tables_sql.DESIGN_MATRIX,
    feature_tables.feature_summary: feature_tables_sql.FEATURE_SUMMARY,
    commerce.customer_activity: commerce_sql.CUSTOMER_ACTIVITY,
    commerce.order_feature_table: commerce_sql.ORDER_FEATURES,
    baselines.segment_frequency_ranking: baselines_sql.SEGMENT_RANKING,
    baselines.baseline_backtest: baselines_sql.BASELINE_BACKTEST,
    scoring.saved_model_probabilities: scoring_sql.PROBABILITIES,
    scoring.submission_from_saved_model: scoring_sql.SUBMISSION,
    scoring.saved_model_importance: scoring_sql.FEATURE_IMPORTANCE,
    scoring.multiclass_error: scoring_sql.ERROR_BY_ROUND,
    scoring.ndcg_at_k: scoring_sql.NDCG_BY_LIST_LENGTH,
    scoring.confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.ranking_quality_by_segment: scoring_sql.QUALITY_BY_SEGMENT,
    deliveries.load_user_csv: deliveries_sql.LOADED_USERS,
    deliveries.load_session_csv: deliveries_sql.LOADED_SESSIONS,
    deliveries.upsert_csv_users: deliveries_sql.MERGED_USERS,
    deliveries.build_feature_tables_from_csv: deliveries_sql.CSV_FEATURE_TABLES,
    late_actions.merge_late_sessions: late_actions_sql.MERGED_SESSION_FEATURES,
    late_actions.rerank_after_late_sessions: late_actions_sql.CHANGED_RANKINGS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_typical_data(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_keys_in_non_utc_zone(
    spark, awkward_dir, as_if_large, job
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])
