import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_matches_sql, collect_rows
from tripcast.operators.encoding import Vocabulary, sanitize_column_names
from tripcast.operators.layout import FeatureLayout
from tripcast.plans.categories import indicator_vocabulary, one_hot_encode
from tripcast.plans.categories_sql import LEVEL_POSITIONS
from tripcast.sources.tables import create_local_table


def make_category_df(spark, counts):
    return create_local_table(
        spark, [(v,) for v, n in counts.items() for _ in range(n)], "c string"
    )


@pytest.mark.parametrize(
    "counts, levels",
    [
        ({"a": 1996, "b": 2, "c": 1, None: 1}, [("Z_RARE", 2), ("a", 1996), ("b", 2)]),
        ({"a": 1997, None: 3}, [("NA", 3), ("a", 1997)]),
        ({"": 1996, None: 2, "NA": 2}, [("", 1996), ("NA", 4)]),
        ({"Z_RARE": 1997, None: 2, "NA": 1}, [("NA", 2), ("Z_RARE", 1998)]),
    ],
)
def test_rare_threshold_is_exclusive_and_same_name_levels_merge(spark, counts, levels):
    df = make_category_df(spark, counts)
    vocabulary = Vocabulary.fit(df, ["c"])
    assert [(level.level, level.n) for level in vocabulary.levels] == levels
    assert (
        sorted(collect_rows(vocabulary.merge_rare(df).groupBy("c").count())) == levels
    )
    assert Vocabulary.from_table(vocabulary.to_table(spark)) == vocabulary


def test_unseen_value_encodes_as_zeros_without_rare_level(spark):
    vocabulary = Vocabulary.fit(make_category_df(spark, {"a": 1, "b": 1}), ["c"])
    merged_df = vocabulary.merge_rare(
        make_category_df(spark, {"b": 1, "new": 1, None: 1})
    )
    assert collect_rows(vocabulary.one_hot(merged_df)) == [(0, 1), (0, 0), (0, 0)]
    encoded_df = merged_df.select(
        vocabulary.indicator_list(), FeatureLayout((), vocabulary).vector()
    )
    assert collect_rows(encoded_df) == [
        (["c_b"], [0.0, 1.0]),
        ([], [0.0, 0.0]),
        ([], [0.0, 0.0]),
    ]


def test_rejects_unbounded_vocabulary(spark):
    with pytest.raises(ValueError, match="too many levels"):
        Vocabulary.fit(make_category_df(spark, {"a": 1}), ["c"], min_share=0)


def test_only_colliding_names_get_numeric_suffix():
    names = ["g_OTHER", "g_other", "g_other_2", "g_a b", "g_a.b", "g_É𝄞", "age"]
    expected = [
        "g_other",
        "g_other_3",
        "g_other_2",
        "g_a_b",
        "g_a_b_2",
        "g___",
        "age_2",
    ]
    assert sanitize_column_names(names, taken=["Age"]) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("aA_.2É", max_size=4)))
def test_sanitized_names_are_unique_and_use_valid_characters(names):
    result = sanitize_column_names(names)
    assert len(set(result)) == len(names)
    assert all(re.fullmatch("[a-z0-9_]*", name) for name in result)


def test_saved_vocabulary_has_index_and_unique_name_per_level(
    spark, awkward_dir, tmp_path
):
    vocabulary_df = indicator_vocabulary(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(vocabulary_df.drop("safe_name"), awkward_dir, LEVEL_POSITIONS)
    saved_vocabulary = Vocabulary.from_table(
        spark.read.parquet(f"{tmp_path}/vocabulary")
    )
    assert (
        len({level.safe_name for level in saved_vocabulary.levels})
        == vocabulary_df.count()
    )


def test_one_hot_columns_match_indicator_lists(spark, small_dir, tmp_path):
    indicators_by_id = dict(
        collect_rows(one_hot_encode(spark, small_dir, str(tmp_path)))
    )
    names = dict(
        collect_rows(
            indicator_vocabulary(spark, small_dir).select("safe_name", "indicator")
        )
    )
    wide_rows = spark.read.parquet(f"{tmp_path}/one_hot").toArrow().to_pylist()
    assert len(wide_rows) == len(indicators_by_id)
    for row in wide_rows:
        assert row.keys() == {"id", "country_destination", *names}
        assert all(
            row[name] == (names[name] in indicators_by_id[row["id"]]) for name in names
        )
