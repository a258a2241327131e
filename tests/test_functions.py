import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from tests.support import collect_rows
from tripcast.functions import dates
from tripcast.functions.columns import if_else, finite, flag, is_in, named, recode
from tripcast.functions.conditions import Contains, Equals, Matches, OneOf
from tripcast.functions.csv_fields import is_valid_record, split_record, parse_field
from tripcast.functions.ranking import decode_label, encode_label, top_k
from tripcast.sources.tables import create_local_table

X = "x"


def evaluate(spark, column_fn, data_type, values):
    df = create_local_table(spark, [(value,) for value in values], f"{X} {data_type}")
    return [value for (value,) in collect_rows(df.select(column_fn(F.col(X))))]


def assert_maps(spark, column_fn, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, data_type, expected))) == expected
    )


def test_null_condition_returns_null(spark):
    assert_maps(spark, lambda x: flag(x > 1), "int", {1: 0, 2: 1, None: None})
    assert_maps(
        spark, lambda x: if_else(x > 1, "a", "b"), "int", {1: "b", 2: "a", None: None}
    )


def test_is_in_is_null_safe(spark):
    assert_maps(spark, lambda x: is_in(x, [1]), "int", {1: True, 2: False, None: False})
    assert_maps(spark, lambda x: is_in(x, [None]), "int", {1: False, None: True})
    assert_maps(spark, lambda x: is_in(x, []), "int", {1: False, None: False})


@pytest.mark.parametrize(
    "condition, expected",
    [
        (Equals(X, "a.c"), [True, False, False, False, None]),
        (OneOf(X, ("a.c", "abc")), [True, True, False, False, False]),
        (Contains(X, "a.c"), [True, False, True, False, None]),
        (Matches(X, "a.c"), [True, True, True, False, None]),
    ],
)
def test_conditions(spark, condition, expected):
    values = ["a.c", "abc", " a.c ", "A.C", None]
    assert evaluate(spark, lambda _: condition.test(), "string", values) == expected


def test_recode_preserves_unmapped_values(spark):
    expected = {"a": "b", "b": "c", "A": "A", None: None}
    assert_maps(spark, lambda x: recode(x, {"a": "b", "b": "c"}), "string", expected)


def test_non_finite_values_become_null(spark):
    values = [1.5, float("nan"), float("inf"), -float("inf"), None]
    assert evaluate(spark, finite, "double", values) == [1.5, None, None, None, None]


def test_escapes_special_characters_in_column_names(spark):
    assert collect_rows(spark.range(1).toDF("a.b `c`").select(named("a.b `c`"))) == [
        (0,)
    ]


def test_parse_date_requires_valid_date_and_full_match(spark):
    valid = {"2014-02-03": dt.date(2014, 2, 3), "2016-2-29": dt.date(2016, 2, 29)}
    invalid = [
        "2014-02-29",
        "2014-02-03 ",
        "2014-02-03\n",
        "2014-02",
        "14-2-3",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(spark, dates.parse_date, "string", valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_parse_packed_timestamp_returns_null_for_invalid_values(spark, kind):
    valid = {
        20130701000000: dt.datetime(2013, 7, 1),
        99991231235959: dt.datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        20141301000000,
        20140101240000,
        20140101006000,
        20140101000060,
        20140101,
        0,
        2**52,
        None,
    ]
    assert_maps(
        spark, dates.parse_packed_timestamp, kind, valid | dict.fromkeys(invalid)
    )


def test_week_of_year_counts_from_january_first(spark):
    expected = {
        dt.date(2016, 1, 7): 1,
        dt.date(2016, 1, 8): 2,
        dt.date(2014, 12, 31): 53,
    }
    assert_maps(spark, dates.week_of_year, "date", expected)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('a ,"\\#é𝄞'), min_size=3, max_size=3), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)

    def parse_line(line):
        fields = F.transform(
            split_record(line), lambda field: parse_field(field, StringType())
        )
        return F.when(is_valid_record(line, 3), fields)

    assert (
        evaluate(spark, parse_line, "string", buffer.getvalue().splitlines()) == records
    )


def test_rejects_malformed_csv_lines(spark):
    # Synthetic, deliberately malformed CSV lines.
    malformed = ["a", "a,b,c", 'a,"b', 'a,b"', 'a,"b"c', 'a, "b"', 'a,"b"""x"']
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(
        [",", '"",""""', '"a,b",c'], True
    )
    assert_maps(spark, lambda x: is_valid_record(x, 2), "string", expected)


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            StringType(),
            {"": "", '""': "", "NA": None, '"NA"': None, " NA": " NA", "12": "12"},
        ),
        (
            IntegerType(),
            {"": None, "NA": None, '"-7"': -7, "1.5": None, "3000000000": None},
        ),
        (
            DoubleType(),
            {"1e2": 100.0, ".5": 0.5, "NaN": None, "1e999": None, "1d": None},
        ),
    ],
)
def test_parse_field_casts_to_target_type(spark, kind, expected):
    assert_maps(spark, lambda x: parse_field(x, kind), "string", expected)


def test_top_k_breaks_ties_by_lowest_index_and_does_not_pad(spark):
    scores = [[0.1, 0.3, 0.3, 0.2, 0.05, 0.05], [0.0, -0.0, 0.5], []]
    expected = [[1, 2, 3, 0, 4], [2, 0, 1], []]
    assert evaluate(spark, lambda x: top_k(x, 5), "array<double>", scores) == expected


def test_encodes_and_decodes_labels(spark):
    classes = ["", "ZZ", "other"]
    label_indices = {"": 0, "other": 2, "Other": None, None: None}
    assert_maps(spark, lambda x: encode_label(x, classes), "string", label_indices)
    assert_maps(
        spark, lambda x: decode_label(x, classes), "double", {0.0: "", 2.0: "other"}
    )
