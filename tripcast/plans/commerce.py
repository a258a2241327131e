"""Jobs that apply the feature operators to commerce data: customer events and order line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.operators.cleaning import Derive
from tripcast.operators.features import FeatureConfig, build_features
from tripcast.operators.measures import (
    DistinctCount,
    Median,
    RowCount,
    join_measures,
    build_value_shares,
    build_spread_measures,
)
from tripcast.sources.tables import read_table

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")

CUSTOMER_MEASURES = (
    RowCount("events_nb"),
    *build_value_shares(
        "event_type",
        {f"type_{event_type}_pct": event_type for event_type in EVENT_TYPES},
    ),
    DistinctCount("event_type_nb", "event_type"),
    *build_spread_measures("value"),
)

ORDER_FEATURES = FeatureConfig(
    id_column="o_orderkey",
    log_key="l_orderkey",
    rules=(Derive("o_orderdate", "to_date(o_orderdate)"),),
    drop=("o_custkey", "o_totalprice"),
    calendar=preset.CALENDAR,
    measures=(
        RowCount("lines_nb"),
        *build_value_shares("l_returnflag", {"returned_pct": "R"}),
        DistinctCount("supplier_nb", "l_suppkey"),
        Median("quantity_med", "l_quantity"),
    ),
)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's event count, event type shares and event value statistics."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey")
    events = read_table(spark, data_dir, "events")
    return join_measures(customers, "c_custkey", events, "user_id", CUSTOMER_MEASURES)


def order_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's calendar features, encoded categories and line item aggregates."""
    orders, line_items = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    date_parts = ("is_weekend", "day_int", "same_season")
    return (
        build_features(orders, line_items, ORDER_FEATURES)
        .listed()
        .select(
            "o_orderkey",
            *[F.col(f"o_orderdate_{part}").alias(part) for part in date_parts],
            "indicators",
            *[measure.name for measure in ORDER_FEATURES.measures],
        )
    )
