import json
import math
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_same_rows,
    collect_rankings_by_id,
    run_query,
    read_submission,
    collect_rows,
    write_table,
)
from tripcast.config import config_from_json
from tripcast.operators.measures import summarize
from tripcast.plans import baselines, behaviour, scoring, signals
from tripcast.plans.scoring_sql import reached_leaves
from tripcast.plans.users_sql import LABELLED_USERS


def test_submission_file_matches_returned_ranking(spark, awkward_dir, tmp_path):
    ranking_df = scoring.submission_from_saved_model(
        spark, awkward_dir, str(tmp_path), k=9
    )
    rankings_by_id = collect_rankings_by_id(ranking_df)
    assert read_submission(tmp_path / "submission" / "csv") == rankings_by_id
    assert {len(countries) for countries in rankings_by_id.values()} == {7}


def test_segment_ranking_is_written_as_submission(spark, awkward_dir, tmp_path):
    ranking_df = baselines.segment_frequency_ranking(spark, awkward_dir, str(tmp_path))
    assert read_submission(
        tmp_path / "segment_submission" / "csv"
    ) == collect_rankings_by_id(ranking_df)


def test_leaf_refit_matches_reference_boosting_implementation(
    spark, awkward_dir, tmp_path
):
    labels = dict(
        run_query(
            awkward_dir, f"SELECT id, country_destination FROM ({LABELLED_USERS})"
        )
    )
    sql = f"SELECT round_no, list((id, country, node_id)) FROM ({reached_leaves(LABELLED_USERS)})"
    margins = defaultdict(Counter)
    user_counts = Counter()
    gradients = defaultdict(float)
    covers = defaultdict(float)

    def compute_leaf_value(leaf):
        return -0.3 * gradients[leaf] / (covers[leaf] + 1)

    for _, leaf_assignments in run_query(awkward_dir, f"{sql} GROUP BY 1 ORDER BY 1"):
        countries = {country for _, country, _ in leaf_assignments}
        for user_id, country, leaf in leaf_assignments:
            user_margins = margins[user_id]
            p = math.exp(user_margins[country]) / sum(
                math.exp(user_margins[c]) for c in countries
            )
            user_counts[leaf] += 1
            gradients[leaf] += p - (labels[user_id] == country)
            covers[leaf] += 2 * p * (1 - p)
        for user_id, country, leaf in leaf_assignments:
            margins[user_id][country] += compute_leaf_value(leaf)

    leaves = run_query(
        awkward_dir, "SELECT node_id, round_no, country FROM saved_model WHERE is_leaf"
    )
    expected = [
        (leaf, *tree, user_counts[leaf], covers[leaf], compute_leaf_value(leaf))
        for leaf, *tree in leaves
    ]
    refitted_df = scoring.refit_saved_model_leaves(
        spark, awkward_dir, str(tmp_path), None, "new"
    )
    assert_same_rows(collect_rows(refitted_df), expected)

    scored_df = scoring.saved_model_probabilities(
        spark, awkward_dir, f"{tmp_path}/models/new/nodes"
    )
    for user_id, country, margin, _ in collect_rows(scored_df):
        assert user_id not in labels or margin == pytest.approx(
            margins[user_id][country]
        )


def test_empty_input_yields_zero_counts_and_null_metrics(spark, awkward_dir, tmp_path):
    for table_name in ("train_users", "sessions"):
        write_table(tmp_path, table_name, [])
    data_dir = str(tmp_path)
    model_path = f"{awkward_dir}/saved_model.parquet"
    errors_df = scoring.multiclass_error(spark, data_dir, model_path)
    assert sorted(collect_rows(errors_df)) == [
        (round_no, 0, 0, None) for round_no in (1, 2, 5)
    ]
    assert collect_rows(scoring.ndcg_at_k(spark, data_dir, model_path))[-1] == (
        5,
        0,
        0,
        None,
    )
    leaves_df = scoring.refit_saved_model_leaves(spark, data_dir, model_path=model_path)
    assert set(collect_rows(leaves_df.select("users", "cover", "leaf_value"))) == {
        (0, 0.0, 0.0)
    }


def test_rejects_model_with_unknown_feature(spark, tmp_path):
    common_fields = {
        "round_no": 1,
        "country": "AA",
        "yes_id": 2,
        "no_id": 3,
        "missing_id": 3,
    }
    nodes = [
        common_fields
        | {"node_id": i, "is_leaf": i > 1, "feature": "shoe_size", "leaf_value": 0.0}
        for i in (1, 2, 3)
    ]
    write_table(tmp_path, "saved_model", nodes)
    with pytest.raises(ValueError, match="shoe_size"):
        scoring.saved_model_probabilities(spark, str(tmp_path))


def test_saved_signal_groups_are_reusable_as_measure_config(
    spark, awkward_dir, tmp_path
):
    shares_df = signals.refresh_signal_groups(spark, awkward_dir, str(tmp_path))
    saved_groups = json.loads((tmp_path / "signal_groups.json").read_text())
    config = config_from_json(
        {"id_column": "id", "log_key": "user_id", "measures": saved_groups}
    )
    rebuilt_df = summarize(
        behaviour.cohort_sessions(spark, awkward_dir), "user_id", config.measures
    )
    assert_same_rows(collect_rows(rebuilt_df), collect_rows(shares_df))
