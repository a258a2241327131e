import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_query, collect_rows
from tripcast import preset
from tripcast.config import config_from_json, config_to_json
from tripcast.operators.features import FeatureConfig, FeatureTable, build_features
from tripcast.operators.measures import Median, RowCount
from tripcast.plans import feature_tables, reports
from tripcast.sources.schemas import SchemaError
from tripcast.sources.tables import create_local_table

ORDER_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "order_features.json"


def copy_with_modified_table(src_dir, dst_dir, name, transform):
    shutil.copytree(src_dir, dst_dir)
    pq.write_table(
        transform(pq.read_table(f"{src_dir}/{name}.parquet")),
        dst_dir / f"{name}.parquet",
    )
    return str(dst_dir)


def test_preset_round_trips_through_json():
    serialized = json.dumps(config_to_json(preset.FEATURES))
    assert config_from_json(json.loads(serialized)) == preset.FEATURES


def test_rejects_unknown_measure_type():
    with pytest.raises(ValueError, match="Mode"):
        config_from_json(
            {"id_column": "id", "log_key": "id", "measures": [{"type": "Mode"}]}
        )


def test_builds_and_exports_features_from_custom_config(spark, small_dir, tmp_path):
    config = config_from_json(json.loads(ORDER_CONFIG_PATH.read_text()))

    def build_order_features(config):
        return feature_tables.build_features_from_config(
            spark, small_dir, str(tmp_path), config, ["orders"], "lineitem", None, "v1"
        )

    features_df = build_order_features(config)
    sql = """
    SELECT o_orderkey, (o_orderpriority < '3')::INT, (quarter(o_orderdate) = 2)::INT,
        nullif(count(l_orderkey), 0), median(l_quantity), avg(l_discount)
    FROM orders LEFT JOIN lineitem ON o_orderkey = l_orderkey
    WHERE year(o_orderdate) >= 1996 GROUP BY ALL
    """
    columns = ["is_pressing", "o_orderdate_quarter_factor_2", "lines", "usual_quantity"]
    actual = collect_rows(features_df.select("o_orderkey", *columns, "mean_discount"))
    assert_same_rows(actual, run_query(small_dir, sql))

    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/exports/v1/{n}") for n in ("train", "test")
    )
    assert set(train_df.columns) ^ set(test_df.columns) == {
        "o_orderkey",
        "o_orderstatus",
    }
    assert "o_orderstatus" in train_df.columns and train_df.count() == len(actual)
    with pytest.raises(ValueError, match="belongs to a run"):
        build_order_features(replace(config, min_level_share=0.5))


def test_infers_features_from_column_types_regardless_of_name(spark, tmp_path):
    schema = "`the.id` int, n boolean, `a b` double, level string, value string"
    entities_df = create_local_table(
        spark, [(1, True, 0.5, "x", "y"), (2, None, None, None, None)], schema
    )
    log_df = create_local_table(spark, [(1, 4), (1, 7)], "value int, `x.y` int")
    measures = (RowCount("count"), Median("median", "x.y"))
    config = FeatureConfig("the.id", "value", label="value", measures=measures)
    build_features(entities_df, log_df, config).save(f"{tmp_path}/table")
    assert sorted(
        collect_rows(FeatureTable.load(spark, f"{tmp_path}/table").listed())
    ) == [
        (1, "train", "y", 1, 0.5, 2, 5.5, ["level_x"]),
        (2, "test", None, None, None, None, None, ["level_NA"]),
    ]
    with pytest.raises(ValueError, match="twice"):
        build_features(entities_df, log_df, replace(config, measures=(RowCount("N"),)))


def test_saves_design_matrix_feature_order(spark, small_dir, tmp_path):
    matrix_df = feature_tables.design_matrix(spark, small_dir, str(tmp_path))
    feature_names = json.loads((tmp_path / "layout" / "features.json").read_text())[
        "ordered"
    ]
    sql = "SELECT id, (age, signup_app IS NOT DISTINCT FROM 'Web') FROM train_users"
    expected = dict(run_query(small_dir, sql))
    for user_id, _, values in collect_rows(matrix_df.filter("label IS NOT NULL")):
        features = dict(zip(feature_names, values, strict=True))
        assert (features["age"], features["signup_app_Web"]) == expected[user_id]
        assert sum(values[87:]) == 12


@pytest.mark.parametrize(
    "job", [reports.validate_inputs, feature_tables.build_feature_tables]
)
def test_rejects_missing_columns_and_type_mismatches(spark, awkward_dir, tmp_path, job):
    def corrupt_schema(users):
        ages = users["age"].cast(pa.string())
        return users.drop_columns(["age", "gender"]).append_column("age", ages)

    with pytest.raises(
        SchemaError, match="test_users: gender is absent.*age is string"
    ):
        job(
            spark,
            copy_with_modified_table(
                awkward_dir, tmp_path / "in", "test_users", corrupt_schema
            ),
        )


def test_counts_duplicate_ids(spark, awkward_dir, tmp_path):
    def add_duplicates(users):
        return pa.concat_tables([users, users[:2], users[:1]])

    data_dir = copy_with_modified_table(
        awkward_dir, tmp_path / "in", "train_users", add_duplicates
    )
    checks = {
        name: counts
        for name, *counts in collect_rows(reports.validate_inputs(spark, data_dir))
    }
    assert checks["repeated_id"] == [2603, 3]
    assert checks["unknown_user"][0] == 3300
