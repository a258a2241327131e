"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TEST_USERS = _schema(
    id=StringType(),
    date_account_created=StringType(),
    timestamp_first_active=LongType(),
    date_first_booking=StringType(),
    gender=StringType(),
    age=DoubleType(),
    signup_method=StringType(),
    signup_flow=IntegerType(),
    site_language=StringType(),
    referral_channel=StringType(),
    referral_campaign=StringType(),
    signup_app=StringType(),
    first_device_type=StringType(),
    first_browser=StringType(),
)
LABEL_FIELD = StructField("country_destination", StringType())
TRAIN_USERS = StructType([*TEST_USERS, LABEL_FIELD])

SESSIONS = _schema(
    user_id=StringType(),
    action=StringType(),
    action_type=StringType(),
    action_detail=StringType(),
    device_type=StringType(),
    secs_elapsed=DoubleType(),
)
LATE_SESSIONS = StructType([*SESSIONS, StructField("delivered_on", DateType())])

CSV_LINES = _schema(
    line_id=LongType(), file_name=StringType(), line_no=IntegerType(), line=StringType()
)

HOLIDAY_CALENDAR = _schema(holiday=DateType())

SAVED_MODEL = _schema(
    node_id=LongType(),
    round_no=IntegerType(),
    country=StringType(),
    depth=IntegerType(),
    is_leaf=BooleanType(),
    feature=StringType(),
    threshold=DoubleType(),
    yes_id=LongType(),
    no_id=LongType(),
    missing_id=LongType(),
    leaf_value=DoubleType(),
    gain=DoubleType(),
    cover=DoubleType(),
)

TABLES = {
    "train_users": TRAIN_USERS,
    "test_users": TEST_USERS,
    "sessions": SESSIONS,
    "late_sessions": LATE_SESSIONS,
    "user_csv_lines": CSV_LINES,
    "session_csv_lines": CSV_LINES,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "saved_model": SAVED_MODEL,
}


def require_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and return it, ignoring column order and extra columns."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{name}: " + "; ".join(errors))
    return df
