"""DuckDB reference queries for the ``deliveries`` jobs."""

from pyspark.sql.types import StructType

from tripcast.plans.feature_tables_sql import FEATURE_TABLES
from tripcast.plans.users_sql import STACKED_USERS
from tripcast.sources import schemas

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def _cast_field_sql(expr: str, type_name: str) -> str:
    if type_name == "string":
        return f"nullif({expr}, 'NA')"
    pattern = " *[-+0-9.eE]+ *" if type_name == "double" else " *[-+]?[0-9]+ *"
    cast_expr = f"TRY_CAST({expr} AS {type_name})"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _parse_csv_sql(table_name: str, schema: StructType, field_count: str) -> str:
    columns = ", ".join(
        f"{_cast_field_sql(f'texts[{index}]', field.dataType.simpleString())} AS {field.name}"
        for index, field in enumerate(schema, start=1)
    )
    return f"""
SELECT line_id, accepted, {columns}
FROM (
    SELECT line_id, regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1) AS fields,
        array_to_string(fields, ',') IS NOT DISTINCT FROM line AND len(fields) = {field_count}
            AS accepted,
        CASE WHEN accepted THEN [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN fields
        ] END AS texts
    FROM {table_name}
    WHERE line_no <> 1 AND line <> ''
)
"""


LOADED_USERS = _parse_csv_sql(
    "user_csv_lines",
    schemas.TRAIN_USERS,
    "CASE WHEN file_name LIKE 'train%' THEN 15 ELSE 14 END",
)
LOADED_SESSIONS = _parse_csv_sql("session_csv_lines", schemas.SESSIONS, "6")

MERGED_USERS = f"""
WITH stored AS (SELECT * EXCLUDE (source) FROM ({STACKED_USERS})),
winners AS (
    SELECT * EXCLUDE (line_id, accepted, date_first_booking), line_id
    FROM ({LOADED_USERS})
    WHERE id <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
),
repeats AS (SELECT * EXCLUDE (line_id) FROM winners INTERSECT SELECT * FROM stored)
SELECT *, CASE WHEN id IN (SELECT id FROM repeats) THEN 'unchanged'
    WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END AS change
FROM winners
UNION ALL
SELECT *, NULL, 'unchanged' FROM stored WHERE id NOT IN (SELECT id FROM winners)
"""

# The CTEs shadow the user tables with the parsed CSV lines, using line_id as the key.
CSV_FEATURE_TABLES = f"""
WITH user_lines AS (SELECT * EXCLUDE (accepted) FROM ({LOADED_USERS}) WHERE accepted),
train_users AS (SELECT line_id AS id, * EXCLUDE (line_id, id) FROM user_lines),
test_users AS (SELECT * FROM train_users WHERE false),
sessions AS (
    SELECT user_lines.line_id AS user_id, acts.* EXCLUDE (line_id, accepted, user_id)
    FROM ({LOADED_SESSIONS}) acts JOIN user_lines ON acts.user_id = user_lines.id
)
SELECT line_id, user_lines.id, features.* EXCLUDE (id)
FROM ({FEATURE_TABLES}) features JOIN user_lines ON features.id = line_id
"""
