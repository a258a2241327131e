import statistics
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, session_settings
from tripcast import preset
from tripcast.functions.conditions import Equals
from tripcast.operators.measures import Custom, Median, Share, join_measures, summarize
from tripcast.operators.order_statistics import running_totals
from tripcast.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    LookupTable,
    join_spread,
)
from tripcast.sources.schemas import SESSIONS
from tripcast.sources.tables import create_local_table

SESSION_ROWS = [
    ("u1", "search", "view", "wishlist", "iPhone", 10.0),
    ("u1", "page_translate_all", "", "p5", "iPhone", 20.0),
    ("u1", "book", "submit", "update_listing", "Mac Desktop", None),
    ("u1", "12", "-unknown-", "contact_host", None, None),
    ("u2", "show", "view", "p5", "iPhone", None),
    ("u2", "show", None, "p5", "iPhone", None),
    ("u9", "book", "click", "p5", "iPhone", 5.0),
    (None, "book", "click", "p5", "iPhone", 5.0),
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def log(spark):
    return create_local_table(spark, SESSION_ROWS, SESSIONS.toDDL())


def test_null_handling_per_measure_type(spark, log):
    users_df = create_local_table(spark, [("u1",), ("u2",), ("u3",)], "id string")
    measures_df = join_measures(users_df, "id", log, "user_id", preset.SESSION_MEASURES)
    actual = measures_df.orderBy("id").toArrow().to_pydict()
    expected = {
        "id": ["u1", "u2", "u3"],
        "sessions_nb": [4, 2, None],
        "type_view_pct": [0.25, None, None],
        "type_null_pct": [0.25, None, None],
        "type_passive_pct": [0.25, 0.5, None],
        "action_translate_pct": [0.25, 0.0, None],
        "detail_listing_pct": [0.5, 0.0, None],
        "device_type_nb": [3, 1, None],
        "device_iphone_pct": [None, 1.0, None],
        "secs_elapsed_min": [10.0, None, None],
        "secs_elapsed_max": [20.0, None, None],
        "secs_elapsed_med": [15.0, None, None],
        "secs_elapsed_range": [10.0, None, None],
    }
    assert {name: actual[name] for name in expected} == expected
    assert len(actual) == 1 + 58


def test_non_strict_shares_and_custom_aggregates(log):
    measures = [
        Share("views", Equals("action_type", "view")),
        Custom("last", "max(action)"),
    ]
    expected = [("u1", 0.25, "search"), ("u2", 0.5, "show"), ("u9", 0.0, "book")]
    assert_same_rows(collect_rows(summarize(log, "user_id", measures)), expected)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0] * 6 + list(range(12))),
            st.none() | st.integers(-3, 3).map(float) | st.floats(-1e300, 1e300),
            st.integers(1, 3),
        ),
        min_size=60,
    )
)
def test_median_is_exact_for_regular_and_hot_keys(spark, rows):
    groups = {key: [] for key, _, _ in rows}
    for key, value, weight in rows:
        groups[key] += [value] * weight if value is not None else []
    expected = [
        (key, statistics.median(group) if group else None)
        for key, group in groups.items()
    ]
    df = create_local_table(spark, rows, "key int, x double, w int")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "4", **NO_COALESCE_CONF}):
        weighted_df = Median("m", "x").table(
            df, "key", F.col("w"), HotKeys.find(df, "key")
        )
        assert_same_rows(
            collect_rows(weighted_df), [row for row in expected if row[1] is not None]
        )
        exploded_df = df.select("key", "x", F.explode(F.sequence(F.lit(1), "w")))
        assert_same_rows(
            collect_rows(summarize(exploded_df, "key", [Median("m", "x")])), expected
        )


def test_median_shuffles_values_once_and_preaggregates_hot_keys(spark):
    events_df = spark.range(20_000, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 0, id % 400) AS key", "double(id % 400 + id div 10000) AS x"
    )
    many_keys_conf = {
        HOT_KEY_ROWS_SETTING: "100",
        BROADCAST_BYTES_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "medians")
    try:
        with session_settings(spark, many_keys_conf):
            actual = collect_rows(
                summarize(events_df, "key", [Median("m", "x")], only=spark.range(300))
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        actual, [(0, 199.5), *((key, key + 0.5) for key in range(1, 300, 2))]
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("medians"))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)
    assert 10_000 <= sum(attempt.shuffleWriteRecords() for attempt in attempts) < 15_000


def test_running_total_for_single_key_spans_multiple_partitions(spark):
    df = spark.range(4000).selectExpr(
        "nullif(1, 1) AS key", "id AS value", "id % 7 AS x"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        totals_df = running_totals(df, ["x"]).withColumn("task", F.spark_partition_id())
        actual = totals_df.toArrow().sort_by("value").to_pydict()
    assert actual["x_through"] == list(accumulate(actual["x"]))
    assert set(actual["x_total"]) == {sum(actual["x"])}
    assert max(Counter(actual["task"]).values()) < 2000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of the rows are identical and 10% have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE int(id) END AS key"
    )
    return spark.range(0, 1600, numPartitions=16).selectExpr(key_expr)


def test_detects_hot_keys(skewed, as_if_large):
    flagged_df = HotKeys.find(skewed, "key").mark(skewed, F.col("key"), "hot")
    assert set(collect_rows(flagged_df.filter("hot").select("key"))) == {(0,), (None,)}
    assert flagged_df.count() == 1600


def test_hot_key_count_is_not_capped(spark):
    df = spark.range(60_001).selectExpr("id div 2 AS key")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "1"}):
        flagged_df = HotKeys.find(df, "key").mark(df, F.col("key"), "hot")
    assert collect_rows(flagged_df.filter("NOT hot")) == [(30_000, False)]


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert LookupTable.of(spark.range(3)).is_small
        assert not LookupTable.of(
            spark.range(3).selectExpr("repeat('x', 500)")
        ).is_small
        assert not LookupTable.of(spark.range(300)).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 900, 3).selectExpr("id AS key", "-id AS found")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(collect_rows(join_spread(skewed, lookup_df, "key", how)), expected)


def test_skew_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, as_if_large
):
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = join_spread(
            skewed, spark.range(1).toDF("key").repartition(2), "key", "inner"
        )
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert sum(partition_sizes.values()) == 800 and len(partition_sizes) >= 4
