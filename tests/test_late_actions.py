import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    run_query,
    collect_rows,
    stop_before_publishing,
)
from tripcast.functions.conditions import Equals
from tripcast.operators.incremental import MeasureStore
from tripcast.operators.measures import (
    Custom,
    DistinctCount,
    Median,
    Range,
    RowCount,
    Share,
)
from tripcast.plans import late_actions
from tripcast.plans.late_actions_sql import ALL_ACTIONS, MERGED_SESSION_FEATURES
from tripcast.plans.scoring_sql import ranked_countries_sql
from tripcast.plans.users_sql import UNLABELLED_USERS
from tripcast.sources.commits import UpsertTable
from tripcast.sources.tables import create_local_table


def test_measure_store_updates_incrementally(spark, tmp_path):
    measures = [
        RowCount("n"),
        Share("a", Equals("kind", "a"), strict=True),
        DistinctCount("kinds", "kind"),
        Median("middle", "x"),
        Range("span", "x"),
    ]
    store = MeasureStore(spark, str(tmp_path), "key", measures)

    def merge_batch(name, *rows):
        return store.absorb(
            name, create_local_table(spark, rows, "key int, kind string, x double")
        )

    assert merge_batch(
        "first", (1, "a", 1.0), (1, "a", 1.0), (1, "b", 9.0), (2, "a", None)
    )
    assert merge_batch(
        "second", (1, "a", 5.0), (2, None, None), (3, "c", 2.0), (None, "a", 1.0)
    )
    assert not merge_batch("second", (1, "a", 5.0))
    assert merge_batch("third", (2, "a", 4.0))
    expected = [
        (1, 4, 0.75, 2, 3.0, 8.0),
        (2, 3, None, 2, 4.0, 0.0),
        (3, 1, 0.0, 1, 2.0, 0.0),
    ]
    assert sorted(collect_rows(store.read())) == expected
    with pytest.raises(ValueError, match="belongs to a run"):
        MeasureStore(spark, str(tmp_path), "key", [Share("a", Equals("kind", "b"))])


def test_rejects_non_mergeable_measure(spark, tmp_path):
    with pytest.raises(ValueError, match="mean cannot be updated"):
        MeasureStore(spark, str(tmp_path), "key", [Custom("mean", "avg(x)")])


def test_interrupted_merge_resumes_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with pytest.raises(Stopped), stop_before_publishing(
        monkeypatch, "measures/commits/0000000003"
    ):
        late_actions.merge_late_sessions(spark, awkward_dir, str(tmp_path))
    late_actions.merge_late_sessions(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    merged_df = late_actions.merge_late_sessions(spark, awkward_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(merged_df, awkward_dir, MERGED_SESSION_FEATURES)


def test_reranks_only_affected_users(spark, awkward_dir, tmp_path):
    changes_df = late_actions.rerank_after_late_sessions(
        spark, awkward_dir, str(tmp_path)
    )
    stored_df = UpsertTable(spark, f"{tmp_path}/published_rankings", ["id"]).read()
    sql = f"""
    SELECT id, list(country ORDER BY rank)[:5]
    FROM ({ranked_countries_sql(UNLABELLED_USERS, ALL_ACTIONS)}) GROUP BY id
    """
    assert_same_rows(
        collect_rows(stored_df.select("id", "top_labels")), run_query(awkward_dir, sql)
    )
    assert 0 < changes_df.filter(F.col("rank") == 1).count() < stored_df.count()

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = late_actions.rerank_after_late_sessions(
        spark, awkward_dir, str(tmp_path)
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(collect_rows(rerun_df), collect_rows(changes_df))
