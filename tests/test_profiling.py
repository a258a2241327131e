"""Tests that sketches stay within their error bounds and that split screening is exact."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import run_query, collect_rows
from tripcast.operators.profiling import sketch_frequent_levels
from tripcast.plans import behaviour, feature_tables
from tripcast.plans.feature_tables_sql import FEATURE_VALUES

SESSION_VALUES_SQL = """
SELECT * FROM (SELECT *, user_id AS who FROM sessions) UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (user_id, action, action_type, action_detail, device_type)
)
"""


def load_training_values(data_dir):
    sql = f"""
    SELECT feature, list(value), list(country_destination) FROM ({FEATURE_VALUES})
    WHERE split = 'train' GROUP BY feature
    """
    return {
        feature: (np.array(x, float), np.array(y))
        for feature, x, y in run_query(data_dir, sql)
    }


def assert_frequent_levels(actual, exact_counts):
    total = sum(exact_counts.values()) // len({column for column, _ in exact_counts})
    approx_counts = {(column, level): n for column, level, n, _ in actual}
    assert len(approx_counts) == len(actual) and {row[3] for row in actual} == {total}
    assert {
        key for key, n in exact_counts.items() if n >= 0.001 * total
    } <= approx_counts.keys()
    for key, n in approx_counts.items():
        assert (
            exact_counts[key] >= 0.0005 * total
            and abs(n - exact_counts[key]) <= 0.0005 * total
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_median_is_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT user_id, list(secs_elapsed) FROM sessions WHERE user_id NOTNULL GROUP BY 1"
    durations = dict(run_query(data_dir, sql))
    actual = collect_rows(behaviour.approx_duration_median(spark, data_dir))
    assert len(actual) == len(durations)
    for user_id, n, minimum, maximum, median in actual:
        values = np.array([value for value in durations[user_id] if value is not None])
        assert n == len(values)
        if n:
            assert (minimum, maximum) == (values.min(), values.max())
            assert (values < median).mean() <= 0.51 and (values > median).mean() <= 0.51
        else:
            assert (minimum, maximum, median) == (None, None, None)


def test_approx_distinct_user_count_is_within_error_bound(spark, medium_dir):
    sql = f"""
    SELECT column_name, value, count(*), count(DISTINCT who) FROM ({SESSION_VALUES_SQL})
    WHERE who <> '' AND column_name <> 'user_id' GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2:] for row in run_query(medium_dir, sql)}
    actual = collect_rows(behaviour.approx_users_per_action(spark, medium_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: n for key, (n, _) in exact_counts.items()
    }
    exact_user_counts = np.array([exact_counts[row[:2]][1] for row in actual])
    abs_error = np.abs([row[3] for row in actual] - exact_user_counts)
    assert (abs_error <= np.maximum(0.05 * exact_user_counts, 2)).mean() >= 0.95
    assert (abs_error <= np.maximum(0.15 * exact_user_counts, 5)).all()


def test_frequent_session_levels_are_within_error_bound(spark, awkward_dir):
    sql = f"SELECT column_name, value FROM ({SESSION_VALUES_SQL}) WHERE column_name NOT LIKE '%type'"
    actual = collect_rows(behaviour.approx_frequent_levels(spark, awkward_dir))
    assert_frequent_levels(actual, Counter(run_query(awkward_dir, sql)))


def test_finds_frequent_levels_when_cardinality_exceeds_sketch_capacity(spark):
    level_expr = """
    CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 1000 = 1 THEN 'just short'
        WHEN id % 2000 IN (2, 502, 1002) THEN NULL ELSE string(id) END AS c
    """
    df = spark.range(0, 300_000, numPartitions=5).selectExpr(level_expr)
    exact_counts = Counter(("c", level) for (level,) in collect_rows(df))
    assert exact_counts["c", None] == 300
    assert_frequent_levels(
        collect_rows(sketch_frequent_levels(df, ["c"], 0.001)), exact_counts
    )


def test_bin_edges_are_observed_values_within_rank_error_bound(spark, awkward_dir):
    edges_by_feature = defaultdict(list)
    for feature, *rest in sorted(
        collect_rows(feature_tables.approx_feature_quantiles(spark, awkward_dir))
    ):
        edges_by_feature[feature].append(rest)
    for feature, (values, _) in load_training_values(awkward_dir).items():
        non_null = values[~np.isnan(values)]
        edge_indices, edges, *counts = zip(*edges_by_feature.pop(feature))
        assert edge_indices == tuple(range(1, 32)) and list(edges) == sorted(edges)
        assert list(map(set, counts)) == [
            {len(non_null)},
            {len(values) - len(non_null)},
        ]
        for k, edge in zip(edge_indices, edges):
            assert edge in non_null
            assert (
                (non_null < edge).mean() - 0.01
                <= k / 32
                <= (non_null <= edge).mean() + 0.01
            )
    assert not edges_by_feature


def test_best_root_splits_match_brute_force_search(spark, awkward_dir):
    gains = defaultdict(dict)
    for feature, (values, labels) in load_training_values(awkward_dir).items():
        countries = np.unique(labels)
        p = 1 / len(countries)
        grad, hess = p - (labels == countries[:, None]), 2 * p * (1 - p)
        for threshold in np.unique(values[~np.isnan(values)]):
            for missing_left in (False, True):
                left = np.where(np.isnan(values), missing_left, values <= threshold)
                if min(left.sum(), (~left).sum()) * hess < 20:
                    continue
                scores = [
                    (grad @ mask) ** 2 / (hess * mask.sum() + 1)
                    for mask in (left, ~left, left | ~left)
                ]
                for country, gain in zip(
                    countries, (scores[0] + scores[1] - scores[2]) / 2
                ):
                    if gain > 0:
                        gains[country, feature][threshold, missing_left] = gain

    actual = collect_rows(feature_tables.best_first_splits(spark, awkward_dir))
    assert sorted(row[:2] for row in actual) == sorted(gains) != []
    for country, feature, gain, threshold, missing_left in actual:
        assert gain == pytest.approx(max(gains[country, feature].values()))
        assert gain == pytest.approx(gains[country, feature][threshold, missing_left])
