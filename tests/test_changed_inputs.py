"""Tests that stored results fully apply or reject changed inputs, at a cost bounded by the batch."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_settings,
)
from tripcast.operators.incremental import MeasureStore
from tripcast.operators.measures import Median, RowCount
from tripcast.operators.skew import HOT_KEY_ROWS_SETTING
from tripcast.plans import behaviour, late_actions
from tripcast.plans.late_actions_sql import CHANGED_RANKINGS, MERGED_SESSION_FEATURES
from tripcast.plans.users import load_cohort_users
from tripcast.sources.commits import UpsertTable
from tripcast.streaming import actions, signups


@pytest.fixture
def data(small_dir, tmp_path):
    """Create a writable data directory with late_sessions as a multi-file Parquet dataset."""
    data_dir = tmp_path / "data"
    (data_dir / "late_sessions.parquet").mkdir(parents=True)
    for name in ("train_users", "test_users", "sessions", "saved_model"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture
def one_day(small_dir):
    sessions = pq.read_table(f"{small_dir}/late_sessions.parquet")
    return sessions.filter(
        pc.equal(sessions["delivered_on"], sessions["delivered_on"][0])
    )


def test_merges_additional_file_for_already_merged_day(spark, data, one_day, tmp_path):
    late_dir = data / "late_sessions.parquet"
    output_dir = f"{tmp_path}/out"
    pq.write_table(one_day[:20], late_dir / "a.parquet")
    late_actions.merge_late_sessions(spark, str(data), output_dir)
    pq.write_table(one_day[10:], late_dir / "b.parquet")
    merged_df = late_actions.merge_late_sessions(spark, str(data), output_dir)
    assert_matches_sql(merged_df, data, MERGED_SESSION_FEATURES)

    table = UpsertTable(spark, f"{output_dir}/session_features/measures", ["id"])
    cohort_ids = collect_rows(load_cohort_users(spark, str(data)).select("id"))
    assert_same_rows(collect_rows(table.read_commit("export").select("id")), cohort_ids)
    assert_same_rows(collect_rows(table.read().select("id")), cohort_ids)

    pq.write_table(one_day[:21], late_dir / "a.parquet")
    with pytest.raises(ValueError, match="were changed"):
        late_actions.merge_late_sessions(spark, str(data), output_dir)


def test_corrected_late_rows_rescore_only_affected_users(
    spark, data, small_dir, tmp_path
):
    sessions = pq.read_table(f"{small_dir}/late_sessions.parquet")
    output_dir = f"{tmp_path}/out"
    for batch in (sessions[:-40], sessions[40:]):
        pq.write_table(batch, data / "late_sessions.parquet/a.parquet")
        changes_df = late_actions.rerank_after_late_sessions(
            spark, str(data), output_dir
        )
    assert_matches_sql(changes_df, data, CHANGED_RANKINGS)
    table = UpsertTable(spark, f"{output_dir}/published_rankings", ["id"])
    assert 0 < table.read_commit("late-2").count() < table.read_commit("late-1").count()


@pytest.mark.parametrize(
    "job",
    [
        late_actions.rerank_after_late_sessions,
        actions.stream_live_rankings,
        signups.stream_rank_new_users,
    ],
)
def test_rejects_modified_model_at_same_path(spark, data, tmp_path, job):
    job(spark, str(data), f"{tmp_path}/out")
    nodes = pq.read_table(data / "saved_model.parquet")
    column_index = nodes.column_names.index("leaf_value")
    negated = nodes.set_column(
        column_index, "leaf_value", pc.negate(nodes["leaf_value"])
    )
    pq.write_table(negated, data / "saved_model.parquet")
    with pytest.raises(ValueError, match="belongs to a run"):
        job(spark, str(data), f"{tmp_path}/out")


def test_single_key_batch_avoids_full_store_scan(spark, tmp_path):
    store = MeasureStore(
        spark, str(tmp_path), "key", [RowCount("n"), Median("middle", "x")]
    )
    log_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "id div 20 AS key", "sqrt(id) AS x"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.absorb("all", log_df)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "one key")
    store.absorb("one", spark.sql("SELECT 0L AS key, 0D AS x"))
    sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("one key"))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, stages)
    assert 0 < sum(attempt.inputRecords() for attempt in attempts) < 1_000_000 / 10
    assert collect_rows(store.read().filter("key = 0")) == [(0, 21, 3.0)]


def test_batch_with_scattered_keys_avoids_full_store_shuffle(spark, tmp_path):
    store = MeasureStore(
        spark, str(tmp_path), "key", [RowCount("n"), Median("middle", "x")]
    )
    store.absorb(
        "all", spark.range(200_000).selectExpr("id div 10 AS key", "double(id) AS x")
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "scattered")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store.absorb("some", spark.range(1000).selectExpr("id AS key", "0D AS x"))
    sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("scattered"))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, stages)
    assert 0 < sum(attempt.shuffleWriteRecords() for attempt in attempts) < 200_000 / 5
    assert collect_rows(store.read().filter("key = 1")) == [(1, 11, 14.0)]


@pytest.mark.parametrize("hot_key_rows", ["50", "1000000"])
def test_scans_sessions_twice_with_or_without_hot_keys(spark, small_dir, hot_key_rows):
    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        history = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            history.apply(i) for i in range(max(0, history.size() - 30), history.size())
        ]

    last_id = max((e.executionId() for e in get_recent_executions()), default=-1)
    settings = {
        HOT_KEY_ROWS_SETTING: hot_key_rows,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        behaviour.session_features(spark, small_dir).collect()
    plans = [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_id
    ]
    assert "".join(plans).count("/sessions.parquet") == 2
