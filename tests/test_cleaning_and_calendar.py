import datetime as dt

import pytest

from tests.support import assert_same_rows, collect_rows
from tripcast import preset
from tripcast.operators.calendar import CalendarRules, add_date_features
from tripcast.operators.cleaning import AsCategory, Canonicalize, Derive, apply_rules
from tripcast.operators.tables import Cohort, split_by_label, stack
from tripcast.sources.tables import create_local_table


def test_flags_and_repairs_invalid_ages(spark):
    expected = [
        (None, None, None, None, None),
        (13.0, 1, 0, 0, None),
        (14.0, 0, 0, 0, 14.0),
        (87.0, 0, 0, 0, 87.0),
        (88.0, 1, 0, 0, 88.0),
        (90.0, 1, 0, 0, 90.0),
        (91.0, 1, 0, 0, None),
        (105.0, 1, 1, 0, None),
        (1899.0, 1, 0, 0, None),
        (1900.0, 1, 0, 0, 114.0),
        (1985.0, 1, 0, 0, 29.0),
        (2012.5, 1, 0, 0, 1.5),
        (2013.0, 1, 0, 1, None),
    ]
    ages_df = create_local_table(spark, [row[:1] for row in expected], "age double")
    assert collect_rows(apply_rules(ages_df, preset.AGE_RULES)) == expected


def test_unusual_browser_flag_is_null_only_if_null_input_affects_result(spark):
    expected = [
        ("iPhone", "Mobile Safari", "Safari", 0),
        ("Android Phone", "Chrome Mobile", "Chrome", 0),
        ("Android Tablet", "Chrome", "Chrome", 1),
        ("Mac Desktop", "Safari", "Safari", 1),
        (None, "-unknown-", "-unknown-", 0),
        (None, "Safari", "Safari", None),
        (None, "Mozilla", "Firefox", 1),
        ("Mac Desktop", None, None, None),
    ]
    schema = "first_device_type string, first_browser string"
    users_df = create_local_table(spark, [row[:2] for row in expected], schema)
    rules = [preset.BROWSER_FAMILIES, preset.UNUSUAL_BROWSER]
    assert collect_rows(apply_rules(users_df, rules)) == expected


def test_rules_are_applied_sequentially(spark):
    rules = [
        AsCategory("code", "before"),
        Derive("code", "code * 2"),
        AsCategory("code", "after"),
        Canonicalize("after", "after", {"six": ("6",)}),
    ]
    assert collect_rows(
        apply_rules(create_local_table(spark, [(3,)], "code int"), rules)
    ) == [(6, "3", "six")]


def test_adds_calendar_features_for_date_column(spark):
    expected = [
        (dt.date(2013, 7, 1), "2", 0, 0, 1, 1),
        (dt.date(2014, 6, 30), "2", 0, 0, 30, 0),
        (dt.date(2014, 7, 4), "6", 1, 1, 4, 1),
        (dt.date(2014, 7, 5), "7", 1, 0, 5, 1),
        (dt.date(2014, 7, 6), "1", 0, 1, 6, 1),
        (dt.date(2014, 10, 1), "4", 0, 0, 1, 0),
        (None, None, None, None, None, 0),
    ]
    dates_df = create_local_table(spark, [row[:1] for row in expected], "d date")
    holidays_df = create_local_table(
        spark, [(dt.date(2014, 7, 4),)] * 2, "holiday date"
    )
    assert_same_rows(
        collect_rows(add_date_features(dates_df, preset.CALENDAR, holidays_df)),
        expected,
    )


def test_detects_date_and_timestamp_columns_by_type(spark):
    row = (
        dt.date(2014, 1, 3),
        dt.datetime(2013, 12, 31, 23, 58, 7),
        dt.date(2000, 1, 1),
    )
    df = create_local_table(spark, [row], "made date, seen timestamp_ntz, key date")
    rules = CalendarRules(
        numeric_parts=("epoch_days", "is_missing"), category_parts=("quarter",)
    )
    actual = add_date_features(df, rules, skip=["key"]).first().asDict()
    expected = {
        "seen_hour": 23,
        "seen_minute": 58,
        "seen_second": 7,
        "seen_date_quarter_factor": "4",
        "made_epoch_days": 16073,
        "made_is_missing": False,
        "made_is_holiday": 0,
        "d_made_seen_date": 3,
        "d_seen_date_made": -3,
    }
    assert {name: actual[name] for name in expected} == expected
    assert [name for name in actual if "key" in name] == ["key"]


def test_rejects_unknown_date_parts():
    with pytest.raises(ValueError, match="fortnight"):
        CalendarRules(numeric_parts=("fortnight",))


@pytest.mark.parametrize(
    "kind, kept, dropped",
    [
        ("bigint", 20130701000000, [20130630235959, 20141301000000]),
        ("string", "2013-7-1", ["2013-6-30", "2014-13-1"]),
        ("date", dt.date(2013, 7, 1), [dt.date(2013, 6, 30)]),
        (
            "timestamp_ntz",
            dt.datetime(2013, 7, 1),
            [dt.datetime(2013, 6, 30, 23, 59, 59)],
        ),
    ],
)
def test_cohort_starts_at_midnight(spark, kind, kept, dropped):
    df = create_local_table(
        spark, [(value,) for value in (kept, None, *dropped)], f"t {kind}"
    )
    assert collect_rows(Cohort("t", dt.date(2013, 7, 1)).select(df)) == [(kept,)]


def test_unions_by_name_and_splits_by_label(spark):
    labelled_df = create_local_table(
        spark, [("a", 1, ""), ("b", 2, None)], "id string, x int, y string"
    )
    combined_df = stack(
        labelled_df, create_local_table(spark, [(3, "c")], "x int, id string")
    )
    train_df, test_df = split_by_label(combined_df, "id", "y")
    assert collect_rows(train_df) == [(1, "")]
    assert collect_rows(test_df) == [("b", 2), ("c", 3)]
    assert split_by_label(combined_df, "id", "y", keep_id=True)[0].columns == [
        "id",
        "x",
        "y",
    ]
